"""Shingling, MinHash signatures and exact Jaccard comparison for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lapsewatch.llm.arrays import mix_hash64, window_hashes, split_words

PERMUTATIONS = 512

# A tree key is the tree index followed by TREE_DEPTH symbols, each a few bits of one MinHash value.
TREES = 20
TREE_DEPTH = 8
SYMBOL_BITS = 7

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, tree_keys array<long>, sketch binary"
)

# Multiplying by an odd number permutes the 32-bit integers.
_MULTIPLIERS = (
    mix_hash64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)
).astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 128
_MATRIX_CELLS = 1 << 22

# A shingle is rare if at most one set in this many contains it.
# Iterating over those sets is then cheaper than adding a matrix column.
_RARE_SHINGLE_DIVISOR = 64


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.index
    ]
    windows, sets = window_hashes(hashes, width), []
    for start, end in pairwise(
        np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
    ):
        if end - start < width:
            sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        else:
            ordered = np.sort(windows[start : end - width + 1])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


def signatures(texts: pa.Array, width: int) -> dict:
    """Compute the SIGNATURE_SCHEMA columns: shingle set size and digest, LSH tree keys and a 1-bit MinHash sketch."""
    sets = build_shingle_sets(texts, width)
    minhashes = np.full((len(sets), PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32)
    for shingles, minhash in zip(sets, minhashes, strict=True):
        column = shingles.astype(np.uint32)[:, None]
        for i in range(0, len(column), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minhash,
                np.minimum.reduce(column[i : i + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS),
                out=minhash,
            )
    mixed = mix_hash64(minhashes.astype(np.uint64))
    symbols = (mixed[:, : TREES * TREE_DEPTH] >> np.uint64(64 - SYMBOL_BITS)).astype(
        np.int64
    )
    paths = symbols.reshape(-1, TREES, TREE_DEPTH) @ (
        1 << SYMBOL_BITS * np.arange(TREE_DEPTH)
    )
    sketches = np.packbits((mixed & np.uint64(1 << 48)) > 0, axis=1)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "tree_keys": list(paths | np.arange(TREES) << SYMBOL_BITS * TREE_DEPTH),
        "sketch": [sketch.tobytes() for sketch in sketches],
    }


def find_similar_pairs(
    sets: Sequence[np.ndarray], n_probes: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose Jaccard similarity is at least `min_percent`.

    Each of the first `n_probes` sets is compared against all sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    owners, shingles = np.arange(len(sets)).repeat(sizes)[order], shingles[order]
    run_starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    doc_freq = np.diff(run_starts, append=len(shingles))
    common = np.zeros((n_probes, len(sets)), np.int32)
    frequent = doc_freq > max(len(sets) // _RARE_SHINGLE_DIVISOR, 1)
    for add, mask in (
        (_add_frequent_shingle_counts, frequent),
        (_add_rare_shingle_counts, ~frequent & (doc_freq > 1)),
    ):
        if mask.any():
            add(
                common,
                owners[mask.repeat(doc_freq)],
                np.arange(mask.sum()).repeat(doc_freq[mask]),
            )
    np.fill_diagonal(common, sizes)
    return np.nonzero(
        common * np.int64(100 + min_percent) - min_percent * sizes
        >= min_percent * sizes[:n_probes, None]
    )


def _add_frequent_shingle_counts(
    common: np.ndarray, owners: np.ndarray, columns: np.ndarray
) -> None:
    """Add frequent-shingle overlaps to `common` by multiplying an incidence matrix by its transpose in chunks."""
    n_probes, n_sets = common.shape
    n_shingles = int(columns[-1]) + 1
    chunk_size = max(min(_MATRIX_CELLS // n_sets, n_shingles), 1)
    for start, end in pairwise(
        columns.searchsorted(np.arange(0, n_shingles + chunk_size, chunk_size))
    ):
        matrix = np.zeros((n_sets, chunk_size), np.float32)
        matrix[owners[start:end], columns[start:end] % chunk_size] = 1
        common += (matrix[:n_probes] @ matrix.T).astype(np.int32)


def _add_rare_shingle_counts(
    common: np.ndarray, owners: np.ndarray, columns: np.ndarray
) -> None:
    """Add rare-shingle overlaps to `common` using each shingle's posting list, which is contiguous in `owners`."""
    for offset in range(1, np.bincount(columns).max()):
        matches = np.flatnonzero(columns[offset:] == columns[:-offset])
        for left, right in permutations((owners[matches], owners[matches + offset])):
            flat_indices = left * common.shape[1] + right
            np.add.at(
                common.ravel(), flat_indices[flat_indices < common.size], np.int32(1)
            )
