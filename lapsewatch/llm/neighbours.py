"""Approximate nearest neighbour search by inner product, using sharded hash-prefix forests.

Vectors are hash-partitioned into shards and queries into blocks. The hash includes the id, so identical vectors
cause no skew. Each task builds one shard's forest and searches it for one query block, and the per-shard top
results are then merged for each query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.hash_forest import HashForest
from lapsewatch.sources.package import ship_package

# Limits on the average size of a shard or block, in vectors and in vector components.
PARTITION_VECTORS = 32_768
PARTITION_COMPONENTS = 1 << 22

# Minimum number of shards and of blocks, so that small searches also run in parallel.
_MIN_PARTITIONS = 3

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    trees: int = 96,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` neighbours by inner product.

    Both inputs hold (vec_id, embedding). Each true neighbour is found with probability at least `recall`,
    regardless of the data; how much of a shard is scanned depends on how well separated the neighbours are.
    Scores are exact, in double precision, and ties go to the smaller id. Rows with the query's own id are excluded.

    Rows without an id are ignored, as are vectors that are null, empty or zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows are separate candidates; a duplicate
    query id is searched once, using its lexicographically smallest vector.
    """
    ship_package(vectors.sparkSession)
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    sizes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    ]
    dimensions = max(max_length or 1 for _, max_length in sizes)
    partition_size = max(min(PARTITION_VECTORS, PARTITION_COMPONENTS // dimensions), 1)
    n_shards, n_blocks = (
        max(math.ceil(count / partition_size), _MIN_PARTITIONS) for count, _ in sizes
    )

    def partition_and_replicate(
        df: DataFrame, part_col: str, n_parts: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        bucketed = df.withColumn(
            part_col,
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_parts)).cast("int"),
        )
        replicated = bucketed.withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        # Set the partition count explicitly: a (shard, block) pair takes far more work than its byte size suggests.
        return replicated.repartition(2 * n_shards * n_blocks, "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        forest = HashForest(
            *_to_ids_and_matrix(shard.sort_by("vec_id"), dimensions), trees, seed
        )
        query_ids, query_vectors = _to_ids_and_matrix(block, dimensions)
        keyed_queries = zip(
            query_ids, query_vectors, forest.keys(query_vectors), strict=True
        )
        ids, scores = zip(
            *(forest.search(*query, k, recall) for query in keyed_queries), strict=True
        )
        return pa.table(
            [
                query_ids.repeat(list(map(len, ids))),
                np.concatenate(ids),
                np.concatenate(scores),
            ],
            _NEIGHBOUR_SCHEMA,
        )

    vector_groups = partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    query_groups = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the min and max are enough to check that all components are finite.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & F.forall("embedding", F.isnotnull)
    )
    is_nonzero = (min_value != 0) | (max_value != 0)
    return (
        df.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
    )


def _to_ids_and_matrix(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["embedding"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix
