"""Locality-sensitive hashing (LSH) forest for maximum inner product search over one shard of vectors.

Each tree is a sorted array of sign-bit hashes. A query starts at its longest matching prefix in
each tree. The prefix is then shortened across all trees in sync until any vector better than the
current k-th result would have been found with the target probability (Bawa et al., 2005, with the
stopping rule of Aumueller et al., 2019). Easy queries stop early; harder ones scan more candidates.
"""

import math

import numpy as np

from lapsewatch.llm.arrays import differing_suffix_bits, concat_ranges

HASH_BITS = 32
_HASH_BATCH_SIZE = 1024


class HashForest:
    """LSH forest index over `vectors`, whose rows must be sorted by `ids` in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * HASH_BITS), np.float32
        )
        norms = np.linalg.norm(vectors, axis=1)
        self._shortest = float(norms.min())
        self._longest = float(norms.max())
        # Candidates are prefiltered in float32; `_error` bounds the rounding error of a unit-vector dot product.
        self._rough = (vectors / self._longest).astype(np.float32)
        self._error = (vectors.shape[1] + 2) * 2.0**-23
        keys = self.keys(vectors).T
        order = keys.argsort(axis=1)
        # Keys are prefixed with their tree index, so concatenating the sorted trees gives one sorted array.
        # The last entry is a sentinel outside every tree, read when indexing just past either end.
        self._keys = np.append(
            np.take_along_axis(keys, order, axis=1), trees << HASH_BITS
        )
        self._rows = order.astype(np.int32).ravel()
        self.vectors_scored = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash key in each tree."""
        hashes = np.empty((len(vectors), self._trees), np.int64)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            batch = vectors[start : start + _HASH_BATCH_SIZE]
            scaled = (batch / np.abs(batch).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            hashes[start : start + _HASH_BATCH_SIZE] = np.packbits(
                scaled @ self._planes > 0, axis=1
            ).view(">u4")
        return hashes | np.arange(self._trees) << HASH_BITS

    def search(
        self, query_id: int, query: np.ndarray, keys: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` candidates' ids and exact scores, excluding `query_id` and breaking ties by lowest id."""
        low = high = self._keys.searchsorted(keys)
        depth = self._deepest_gain(keys, low, high, min(k, self._trees))
        seen = self._ids == query_id
        unit_query = (query / np.linalg.norm(query)).astype(np.float32)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        while True:
            suffix_bits = HASH_BITS - depth
            prefixes = keys >> suffix_bits << suffix_bits
            new_low, new_high = self._keys.searchsorted(
                [prefixes, prefixes + (1 << suffix_bits)]
            )
            positions = concat_ranges(
                np.concatenate([new_low, high]),
                np.concatenate([low - new_low, new_high - high]),
            )
            low = new_low
            high = new_high
            prev_seen = seen.copy()
            seen[self._rows.take(positions)] = True
            new_rows = (seen != prev_seen).nonzero()[0]
            self.vectors_scored += len(new_rows)

            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate(
                [scores, self._rough.take(new_rows, axis=0) @ unit_query]
            )
            if len(scores) >= k:
                threshold = np.partition(scores, -k)[-k] - 2 * self._error
                rows = rows[scores >= threshold]
                scores = scores[scores >= threshold]
                remaining_levels = depth - self._sufficient_depth(
                    threshold * self._longest, recall
                )
                if remaining_levels <= 0:
                    break
                # Ascend only part of the way, since finding better candidates reduces the number of levels needed.
                depth -= math.ceil(remaining_levels / 3)
            elif depth > 0:
                depth = self._deepest_gain(
                    keys, low, high, min(k - len(scores), self._trees)
                )
            else:
                break
        scores = np.einsum("ij,j->i", self._vectors[rows], query)
        top_k = np.lexsort((rows, -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _deepest_gain(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int
    ) -> int:
        """Return the longest prefix length that matches unscanned entries in at least `trees` trees."""
        adjacent_keys = self._keys.take([low - 1, high])
        suffix_bits = np.sort(differing_suffix_bits(adjacent_keys, keys).min(axis=0))
        return max(HASH_BITS - int(suffix_bits[trees - 1]), 0)

    def _sufficient_depth(self, projection: float, recall: float) -> int:
        """Return the maximum depth that achieves `recall` for vectors with this projection onto the query."""
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
        per_tree_recall = 1 - (1 - recall) ** (1 / self._trees)
        return sum(
            bit_collision_prob**depth >= per_tree_recall
            for depth in range(1, HASH_BITS + 1)
        )
