"""Skew-tolerant candidate edge generation using a prefix-filter join (Xiao, Wang, Lin and Yu, 2008).

Under a global shingle ordering, two similar sets must share a shingle in their prefixes. Rare shingles sort first,
so a common passage stays out of the prefix of a document with enough unique content. All documents that share a
prefix shingle are compared pairwise, unless they already belong to the same family. The cost per shingle is thus its
document count times the count outside its largest family, and this work is partitioned into cells of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    to_byte_buffer,
    concat_ranges,
    mix_hash64,
    label_components,
)
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.llm.lsh_forest import max_hamming_distance
from lapsewatch.llm.minhash import build_shingle_sets
from lapsewatch.llm.workers import slices, with_computed_columns
from lapsewatch.sources.package import ship_package
from lapsewatch.sources.scratch import materialize

# Upper bound on the average number of rows per cell on each side of the join (probe and build).
CELL_ROWS = 1_000

# Shingles hash into a fixed number of counters. Collisions add work but lose no edges, as any global order is valid.
_COUNTER_BITS = 20
_PARITY_BITS = 9
_PAIR_BATCH_SIZE = 1 << 17

_CELL_KEY = ("shingle", "block", "turn")


def find_prefix_edges(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return (doc_id, partner) edges from (doc_id, family, n_shingles, sketch, text), which should be file-backed.

    The edges connect all documents from different families whose similarity may reach `min_percent`. The size,
    position and parity filters have no false negatives; the sketch filter is the same as in the LSH forest.
    """
    ship_package(docs.sparkSession)
    counters = docs.sparkSession.sparkContext.broadcast(
        _shingle_counters(docs, shingle_words)
    )

    def compute_prefixes(texts: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        return {
            "prefix": [
                _prefix(shingles, counters.value, min_percent)
                for shingles in shingle_sets
            ],
            "parity": [*map(_parity_sketch, shingle_sets)],
        }

    prefixes_df = with_computed_columns(
        docs, F.col("text"), compute_prefixes, "prefix array<long>, parity binary"
    )
    postings_df = materialize(prefixes_df.drop("text")).select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells_df = _assign_cells(postings_df.drop("prefix"), min_percent).repartition(
        n_partitions, *_CELL_KEY
    )
    sorted_df = cells_df.sortWithinPartitions(*_CELL_KEY, F.desc("probes"))
    return sorted_df.mapInArrow(
        partial(_join_cells, min_percent=min_percent), "doc_id long, partner long"
    ).distinct()


def _hash_buckets(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (mix_hash64(shingles) >> np.uint64(64 - bits)).astype(np.int64)


def _shingle_counters(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Count the shingles in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                np.add.at(
                    counts,
                    _hash_buckets(
                        np.concatenate(build_shingle_sets(texts, shingle_words)),
                        _COUNTER_BITS,
                    ),
                    1,
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "slot long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("slot")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    counters = np.zeros(1 << _COUNTER_BITS, np.int64)
    counters[totals["slot"].to_numpy()] = totals["holders"].to_numpy()
    return counters


def _prefix(shingles: np.ndarray, counters: np.ndarray, min_percent: int) -> np.ndarray:
    """Return the rarest shingles of a sorted set, taking one more than a similar set can be missing."""
    order = counters[_hash_buckets(shingles, _COUNTER_BITS)].argsort(kind="stable")
    return shingles[order[: len(shingles) * (100 - min_percent) // 100 + 1]].view(
        np.int64
    )


def _parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap where each shingle flips one bit. Hamming distance lower-bounds the symmetric difference size."""
    return np.packbits(
        np.bincount(_hash_buckets(shingles, _PARITY_BITS), minlength=1 << _PARITY_BITS)
        & 1
    ).tobytes()


def _assign_cells(postings_df: DataFrame, min_percent: int) -> DataFrame:
    """Replicate each shingle's rows into cells so that every row outside its largest family probes all the others."""
    # In the smaller set of a pair, the first shared shingle must fall in the shorter prefix used for equal-sized sets.
    in_index_prefix = (100 + min_percent) * F.col("position") <= (
        100 - min_percent
    ) * F.col("n_shingles")
    family_stats_df = postings_df.groupBy("shingle", "family").agg(
        F.count("*").alias("rows"), F.max(in_index_prefix).alias("leads")
    )
    layout_df = family_stats_df.groupBy("shingle").agg(
        F.max_by("family", "rows").alias("largest"),
        F.ceil(F.sum("rows") / CELL_ROWS).alias("blocks"),
        F.ceil((F.sum("rows") - F.max("rows")) / CELL_ROWS).alias("turns"),
        F.max("leads").alias("leads"),
    )
    candidates_df = lookup_join(
        postings_df,
        materialize(layout_df.filter("leads AND turns > 0").drop("leads")),
        ["shingle"],
        "inner",
    )

    def assign_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", "sketch"), F.col(count_col))

    def list_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    return (
        candidates_df.withColumn("turn", F.explode(list_buckets("turns")))
        .withColumn(
            "probes",
            (F.col("family") != F.col("largest"))
            & (F.col("turn") == assign_bucket("turns")),
        )
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("probes"), list_buckets("blocks")).otherwise(
                    F.array(assign_bucket("blocks"))
                )
            ),
        )
        .drop("largest", "blocks", "turns")
    )


def _join_cells(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Stream edges from sorted cells, buffering each batch's last cell because it may continue in the next batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        cell_ids = _cell_ids(rows)
        last_cell_start = int(cell_ids.searchsorted(cell_ids[-1]))
        pending = rows[last_cell_start:]
        if last_cell_start:
            yield _build_edges(rows[:last_cell_start], min_percent)
    if pending is not None:
        yield _build_edges(pending, min_percent)


def _cell_ids(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in _CELL_KEY])
    return np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum())


def _build_edges(rows: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Compare each probe row with the subsequent rows in its cell, returning at most one edge per row."""
    ids, families, sizes, positions = (
        rows[name].to_numpy() for name in ("doc_id", "family", "n_shingles", "position")
    )
    cell_ids = _cell_ids(rows)
    roots = np.arange(len(rows))
    pair_counts = (cell_ids.searchsorted(cell_ids, "right") - roots - 1) * rows[
        "probes"
    ].to_numpy(zero_copy_only=False)

    def hamming_distance(name: str, pairs: np.ndarray) -> np.ndarray:
        left, right = (
            to_byte_buffer(rows[name])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
            .take(pairs, axis=0)
        )
        return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)

    for start, end in pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1),
            len(rows),
        ]
    ):
        probe_indices = np.arange(start, end)
        pairs = np.stack(
            [
                probe_indices.repeat(pair_counts[probe_indices]),
                concat_ranges(probe_indices + 1, pair_counts[probe_indices]),
            ]
        )
        passes_position_filter = (100 + min_percent) * (sizes - positions)[pairs].min(
            axis=0
        ) >= min_percent * sizes[pairs].sum(0)
        pairs = pairs[:, passes_position_filter & np.not_equal(*families[pairs])]
        pairs = pairs[
            :,
            (100 + min_percent) * hamming_distance("parity", pairs)
            <= (100 - min_percent) * sizes[pairs].sum(0),
        ]
        pairs = pairs[
            :, hamming_distance("sketch", pairs) <= max_hamming_distance(min_percent)
        ]
        roots = label_components(len(rows), *roots[pairs])[roots]
    has_edge = ids != ids[roots]
    return pa.record_batch({"doc_id": ids[has_edge], "partner": ids[roots[has_edge]]})
