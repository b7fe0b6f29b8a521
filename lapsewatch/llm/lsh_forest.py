"""Candidate edge generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a sequence of MinHash values, so a node is a contiguous range of rows with
a common key prefix. A document descends while its node is dense, and its nearest rows within that node are
its candidates. Depth therefore adapts to local density: shallow where documents are sparse, and deep where
many share a passage. The sort is range-partitioned, so a dense node is spread over as many tasks as needed.

The nearest rows cover only part of a dense node. Documents that reach DENSE_NODE_DEPTH are therefore
emitted even without a candidate, so that they can be joined with each other exhaustively.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    to_byte_buffer,
    differing_suffix_bits,
    label_components,
)
from lapsewatch.llm.minhash import PERMUTATIONS, SYMBOL_BITS, TREE_DEPTH
from lapsewatch.sources.scratch import materialize

# A node with more rows than this is dense. In any other node, all rows are candidates of each other.
NODE_ROWS = 16

# At 80% similarity, all but 3 in 100,000 pairs share a node of this depth in some tree.
# One pair in 40 shares no node at full depth.
DENSE_NODE_DEPTH = 4

# Reject a candidate if its sketch distance is this many standard deviations above that of a pair at the threshold.
_SKETCH_DEVIATIONS = 4.0

_SORT_COLUMNS = ("key", "sketch", "doc_id")
_SCAN_RESULT_SCHEMA = (
    "key long, sketch binary, doc_id long, n_shingles long, partner long, depth long"
)


def find_candidate_edges(signatures_df: DataFrame, min_percent: int) -> DataFrame:
    """Return (doc_id, partner, depth) edges connecting all candidates that may reach `min_percent` similarity.

    Instead of all pairs, each tree emits at most one edge per document, to the first of its connected
    candidates. `depth` is the tree depth the document reached, which peaks at the centre of a dense region.
    At DENSE_NODE_DEPTH or deeper, a document without candidates gets a self-loop.
    """
    entries = signatures_df.select(
        F.explode("tree_keys").alias("key"), "sketch", "doc_id", "n_shingles"
    )
    scan = partial(_scan_sorted_entries, min_percent=min_percent)
    scan_results = materialize(
        entries.orderBy(*_SORT_COLUMNS).mapInArrow(scan, _SCAN_RESULT_SCHEMA)
    )
    # Rescan the first and last rows of each partition to match neighbours across partition boundaries.
    boundary = (
        scan_results.filter("partner IS NULL").select(*entries.columns).distinct()
    )
    boundary = boundary.repartition(
        F.shiftright("key", SYMBOL_BITS * TREE_DEPTH)
    ).sortWithinPartitions(*_SORT_COLUMNS)
    combined = scan_results.unionByName(boundary.mapInArrow(scan, _SCAN_RESULT_SCHEMA))
    return combined.filter("partner IS NOT NULL").select("doc_id", "partner", "depth")


def dense_node_depths(keys: np.ndarray) -> np.ndarray:
    """Return the depth of the deepest dense node containing each of the sorted keys. The root has depth 0."""
    suffix_symbols = -(
        -differing_suffix_bits(keys[NODE_ROWS:], keys[:-NODE_ROWS]) // SYMBOL_BITS
    )
    window_depths = np.maximum(TREE_DEPTH - suffix_symbols, 0)
    return sliding_window_view(np.pad(window_depths, NODE_ROWS), NODE_ROWS + 1).max(
        axis=1
    )[: len(keys)]


def max_hamming_distance(min_percent: int) -> float:
    """Return the maximum Hamming distance allowed between the sketches of two candidates."""
    flip_prob = (1 - min_percent / 100) / 2
    return (
        PERMUTATIONS * flip_prob
        + _SKETCH_DEVIATIONS * (PERMUTATIONS * flip_prob * (1 - flip_prob)) ** 0.5
    )


def _scan_sorted_entries(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted entries and yield their edges, then the partition's boundary rows with a null `partner`."""
    head = tail = None
    for batch in batches:
        entries = batch if tail is None else pa.concat_batches([tail, batch])
        if head is None or len(head) < NODE_ROWS:
            head = entries[:NODE_ROWS]
        tail = entries[max(len(entries) - NODE_ROWS, 0) :]
        yield _build_edges(entries, min_percent)
    if head is not None:
        boundary = pa.concat_batches([head, tail])
        nulls = pa.nulls(len(boundary), pa.int64())
        yield boundary.append_column("partner", nulls).append_column("depth", nulls)


def _build_edges(entries: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    keys, ids, sizes = (
        entries[name].to_numpy() for name in ("key", "doc_id", "n_shingles")
    )
    sketches = (
        to_byte_buffer(entries["sketch"])[0]
        .view(np.uint64)
        .reshape(-1, PERMUTATIONS // 64)
    )
    depths = dense_node_depths(keys)
    suffix_bits = (TREE_DEPTH - depths) * SYMBOL_BITS
    max_distance = max_hamming_distance(min_percent)

    pairs = []
    for offset in range(1, NODE_ROWS + 1):
        same_node = (keys[offset:] ^ keys[:-offset]) >> np.maximum(
            suffix_bits[offset:], suffix_bits[:-offset]
        ) == 0
        smaller = np.minimum(sizes[offset:], sizes[:-offset])
        larger = np.maximum(sizes[offset:], sizes[:-offset])
        rows = np.flatnonzero(same_node & (100 * smaller >= min_percent * larger))
        distances = np.bitwise_count(
            sketches.take(rows, axis=0) ^ sketches.take(rows + offset, axis=0)
        ).sum(axis=1)
        pairs.append(rows[distances <= max_distance] + np.array([[0], [offset]]))
    pairs = np.hstack(pairs)
    linked = np.flatnonzero(
        (np.bincount(pairs.ravel(), minlength=len(ids)) > 0)
        | (depths >= DENSE_NODE_DEPTH)
    )
    edges = {
        "doc_id": ids[linked],
        "partner": ids[label_components(len(ids), *pairs)[linked]],
        "depth": depths[linked],
    }
    return pa.record_batch(
        {field.name: pa.nulls(len(linked), field.type) for field in entries.schema}
        | edges
    )
