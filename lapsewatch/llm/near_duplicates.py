"""Near-duplicate detection using MinHash signatures, an LSH forest and exact Jaccard verification.

1. Documents are deduplicated by shingle set, so any number of exact duplicates costs one entry.
2. The forest's candidate edges group the rest into candidate clusters (the `family` column). The forest sees only
   some pairs in dense nodes, so all documents in those nodes are also prefix-joined on their rarest shingles.
3. Only the texts of cluster members are read again. Each cluster is split into blocks of bounded size, each with a
   copy of the cluster's most central document (its hub), and the edges within a block are verified exactly.
4. Most members are then connected to the hub. The unmatched ones are compared with the whole cluster, block by
   block, so no edge within a cluster is lost. Only this step scales with unmatched members times cluster size.

No step emits all pairs in a group: each task returns one edge per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import label_components
from lapsewatch.llm.columns import text_or_empty, unique_column_name
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.llm.lsh_forest import DENSE_NODE_DEPTH, find_candidate_edges
from lapsewatch.llm.minhash import (
    SIGNATURE_SCHEMA,
    build_shingle_sets,
    signatures,
    find_similar_pairs,
)
from lapsewatch.llm.prefix_join import find_prefix_edges
from lapsewatch.llm.workers import slices, with_computed_columns
from lapsewatch.sources.scratch import materialize

# Limits on the average block size. Clusters larger than SMALL_CLUSTER_SIZE are split further for parallelism.
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 1_000_000
SMALL_CLUSTER_SIZE = 128

_TEXT_KEY = ["doc_id", "text_hash"]
_EDGE_BATCH_SIZE = 10_000


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Group near-duplicates and return (doc_id, text_hash, n_shingles, component_id, kept) for every row.

    Each document becomes a set of `shingle_words`-word shingles, with A-Z lower-cased; a shorter text is
    one shingle. Two documents match if their Jaccard similarity is at least `min_percent`.
    `component_id` is the smallest id in the connected component, and `kept` is true if it equals `doc_id`.
    There are no false positives. The signatures miss about one match in 10,000 at 80% similarity, and far
    fewer above that, regardless of how many other documents share a passage with the pair.

    Rows without words or without an id match nothing and are kept. Rows that share an id are treated
    as one vertex in the match graph. `text_hash` distinguishes such rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), _text_hash(), text_or_empty("text")
    ).toDF(*_TEXT_KEY, "text")
    minhashed = with_computed_columns(
        texts, F.col("text"), partial(signatures, width=shingle_words), SIGNATURE_SCHEMA
    )
    minhashed = materialize(minhashed.drop("text"))
    representative = F.min(F.struct(*_TEXT_KEY, "n_shingles", "tree_keys", "sketch"))
    deduped = materialize(
        minhashed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(representative.alias("first"), F.count("*").alias("rows"))
        .select("digest", "rows", "first.*")
    )

    members = _get_cluster_members(
        texts, deduped, _find_cluster_edges(texts, deduped, shingle_words, min_percent)
    )
    components = connected_components(
        _verify_edges(members, shingle_words, min_percent)
    ).toDF("doc_id", "component_id")
    duplicate_groups = deduped.join(components, "doc_id", "left").filter(
        "rows > 1 OR component_id IS NOT NULL"
    )
    component_id = F.expr(
        "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id"
    )
    joined = lookup_join(
        minhashed,
        materialize(duplicate_groups.select("digest", component_id)),
        ["digest"],
    )
    return joined.select(*_TEXT_KEY, "n_shingles", component_id).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns, deduplicated by id and text."""
    hash_col = unique_column_name("_text_hash", docs)
    kept_col = unique_column_name("_kept", docs)
    flagged = find_near_duplicates(
        docs, shingle_words=shingle_words, min_percent=min_percent
    )
    by_text = flagged.groupBy(*_TEXT_KEY).agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        by_text.filter("NOT kept OR rows > 1")
        .drop("rows")
        .toDF("doc_id", hash_col, kept_col)
    )
    duplicates = duplicates.withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    joined = lookup_join(
        docs.withColumn(hash_col, _text_hash()), duplicates, ["doc_id", hash_col]
    )
    deduped = joined.filter(F.col(kept_col).isNull())
    if not duplicates.filter(kept_col).isEmpty():
        deduped = deduped.unionByName(
            joined.filter(kept_col).dropDuplicates(["doc_id", hash_col])
        )
    return deduped.drop(hash_col, kept_col)


def _text_hash() -> Column:
    return F.xxhash64("text")


def _min_block_count() -> Column:
    """Return an aggregate expression for the minimum number of blocks needed to hold a group of members."""
    return F.ceil(
        F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    )


def _block_count() -> Column:
    """Return an aggregate expression for the number of blocks to split a cluster into."""
    doc_count = F.count("*")
    return F.greatest(
        F.ceil(F.least(doc_count / SMALL_CLUSTER_SIZE, F.sqrt(doc_count) / 3)),
        _min_block_count(),
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*_TEXT_KEY), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _find_cluster_edges(
    texts: DataFrame, deduped: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return (doc_id, partner, depth) for the forest's candidate edges, plus the edges it misses in dense nodes."""
    depth_aggs = F.sum("depth").alias("depth"), (
        F.max("depth") >= DENSE_NODE_DEPTH
    ).alias("crowded")
    candidates = materialize(
        find_candidate_edges(deduped, min_percent)
        .groupBy("doc_id", "partner")
        .agg(*depth_aggs)
    )
    edges = candidates.drop("crowded")
    dense_edges = candidates.filter("crowded")
    if dense_edges.isEmpty():
        return edges
    clusters = connected_components(edges.select("doc_id", "partner")).toDF(
        "doc_id", "family"
    )
    dense = deduped.join(dense_edges, "doc_id", "left_semi").join(
        clusters, "doc_id", "left"
    )
    dense = materialize(
        dense.select(
            *_TEXT_KEY,
            "n_shingles",
            "sketch",
            F.expr("coalesce(family, doc_id) AS family"),
        )
    )
    dense = lookup_join(texts, dense, _TEXT_KEY, "inner").dropDuplicates(_TEXT_KEY)
    prefix_edges = find_prefix_edges(
        materialize(dense.drop("text_hash")), shingle_words, min_percent
    )
    return edges.unionByName(materialize(prefix_edges).withColumn("depth", F.lit(0)))


def _get_cluster_members(
    texts: DataFrame, deduped: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the text of each shingle set that has candidates, with its cluster's id (`family`), `blocks` and `hub`."""
    clusters = connected_components(edges.select("doc_id", "partner")).toDF(
        "doc_id", "family"
    )
    centrality = edges.groupBy("doc_id").agg(F.sum("depth").alias("depth"))
    members = materialize(
        deduped.select(*_TEXT_KEY, "n_shingles")
        .join(clusters, "doc_id")
        .join(centrality, "doc_id")
    )
    layout = members.groupBy("family").agg(
        _block_count().alias("blocks"), F.max_by("text_hash", "depth").alias("hub")
    )
    with_texts = lookup_join(
        texts, members.drop("depth"), _TEXT_KEY, "inner"
    ).dropDuplicates(_TEXT_KEY)
    return materialize(lookup_join(with_texts, materialize(layout), ["family"]))


def _verify_edges(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return verified edges that give the same connected components as all matching pairs within each cluster."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hub = F.col("text_hash") == F.col("hub")

    def verify_cells(cells: DataFrame) -> DataFrame:
        cell_key = ("family", "block", "turn")
        rows = cells.select(
            *cell_key, *_TEXT_KEY, is_hub.alias("is_hub"), "probes", "text"
        )
        ordered = rows.repartition(num_partitions, *cell_key).sortWithinPartitions(
            *cell_key, F.desc("probes")
        )
        compare = partial(
            _compare_within_cells, shingle_words=shingle_words, min_percent=min_percent
        )
        return ordered.mapInArrow(
            compare, "doc_id long, text_hash long, root long, with_hub boolean"
        )

    block_ids = F.when(is_hub, _all_block_ids("blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    blocked = members.withColumn("block", F.explode(block_ids)).withColumns(
        {"turn": F.lit(0), "probes": F.lit(True)}
    )
    block_edges = materialize(verify_cells(blocked))

    large_cluster_members = members.filter("blocks > 1")
    unmatched = large_cluster_members.join(
        block_edges.filter("NOT with_hub"), _TEXT_KEY, "left_semi"
    )
    # The cluster is replicated once per round (`turn`), so each round handles a full block of unmatched members.
    round_counts = materialize(
        unmatched.groupBy("family").agg(_min_block_count().alias("turns"))
    )
    if round_counts.isEmpty():
        return block_edges.select("doc_id", "root")
    probe_rows = (
        lookup_join(unmatched, round_counts, ["family"])
        .withColumn("block", F.explode(_all_block_ids("blocks")))
        .withColumns({"turn": _block_id("turns"), "probes": F.lit(True)})
    )
    candidate_rows = (
        lookup_join(large_cluster_members, round_counts, ["family"], "inner")
        .withColumn("turn", F.explode(_all_block_ids("turns")))
        .withColumns({"block": _block_id("blocks"), "probes": F.lit(False)})
    )
    return block_edges.unionByName(
        verify_cells(probe_rows.unionByName(candidate_rows))
    ).select("doc_id", "root")


def _compare_within_cells(
    batches: Iterator[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare the probe rows of each (family, block, turn) cell with all its rows, buffering one cell at a time."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            sets = (
                hashes
                for texts in slices(batch["text"])
                for hashes in build_shingle_sets(texts, shingle_words)
            )
            yield from zip(
                *batch.drop_columns("text").to_pydict().values(), sets, strict=True
            )

    def to_record_batch(edges: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*edges, strict=True)), ["doc_id", "text_hash", "root", "with_hub"]
        )

    edges: list[tuple] = []
    for _, cell_rows in groupby(iter_rows(), itemgetter(0, 1, 2)):
        *_, ids, text_hashes, is_hub, is_probe, sets = zip(*cell_rows, strict=True)
        roots = label_components(
            len(ids), *find_similar_pairs(sets, sum(is_probe), min_percent)
        )
        connected_to_hub = np.bincount(roots, is_hub)[roots] > 0
        edges += zip(
            ids,
            text_hashes,
            np.array(ids)[roots].tolist(),
            connected_to_hub.tolist(),
            strict=True,
        )
        if len(edges) >= _EDGE_BATCH_SIZE:
            yield to_record_batch(edges)
            edges = []
    if edges:
        yield to_record_batch(edges)
