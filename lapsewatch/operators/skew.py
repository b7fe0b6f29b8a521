"""Skew handling: distribute the rows of a hot member key, or of a large explode, across many tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.scratch import materialize

# Target rows per slice when one member's rows are split across tasks.
SLICE_ROWS = 100_000

# Maximum number of hot keys to salt. Any other key has less than 1 / MAX_HOT_KEYS of all rows,
# and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Without a members table, hot keys are detected by counting rows in this many hash buckets.
COUNTED_BUCKETS = 1 << 18

# Size limit for a broadcast table or a per-task hash table, and the bytes per row excluding its id.
HASH_TABLE_BYTES = 64 << 20
ROW_BYTES = 48

# Maximum number of 64-bit member id hashes to broadcast.
BROADCAST_HASHES = 8_000_000


def skew_join_by_member(
    facts: DataFrame,
    members: DataFrame,
    slice_rows: int = SLICE_ROWS,
    hash_table_bytes: int = HASH_TABLE_BYTES,
) -> DataFrame:
    """Inner-join `facts` to one narrow row per member, without shuffling a hot key into a single partition.

    `members` is read more than once, so it should be file-backed. An optional `fact_rows` column with each
    member's row count in `facts` avoids recounting. `members` is broadcast if its estimated size is small.
    Otherwise the join is salted: a hot key's member row is replicated once per slice, and its facts are
    salted by input partition id, which also separates duplicate rows and is stable across task retries.
    """
    size_bytes = members.selectExpr(
        f"coalesce(sum(octet_length(msno) + {ROW_BYTES}), 0)"
    ).first()[0]
    if size_bytes <= hash_table_bytes:
        return facts.join(F.broadcast(members.drop("fact_rows")), "msno")
    if "fact_rows" not in members.columns:
        members = materialize(
            members.join(
                facts.groupBy("msno").agg(F.count("*").alias("fact_rows")), "msno"
            )
        )
    members = members.withColumn(
        "slices", F.ceil(F.col("fact_rows") / slice_rows)
    ).drop("fact_rows")
    hot_keys = (
        members.filter("slices > 1")
        .orderBy(F.desc("slices"), "msno")
        .limit(MAX_HOT_KEYS)
    )
    salted_facts = (
        facts.join(F.broadcast(hot_keys.select("msno", "slices")), "msno", "left")
        .withColumn("slice", F.expr("spark_partition_id() % coalesce(slices, 1)"))
        .drop("slices")
    )
    replicated_members = members.withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    ).drop("slices")
    if size_bytes <= hash_table_bytes * _get_shuffle_partitions(facts):
        replicated_members = replicated_members.hint("shuffle_hash")
    return salted_facts.join(replicated_members, ["msno", "slice"]).drop("slice")


def with_salt(facts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add a salt column, `slice`, so that a shuffle by member and slice spreads hot keys across partitions.

    `facts` is read twice, so it should be file-backed. Rows are counted per hash bucket of member ids,
    which bounds the size of the broadcast counts regardless of the number of members. Rows in oversized
    buckets are salted by input partition id; all others get slice 0.
    """
    bucketed = facts.withColumn(
        "id_bucket", F.pmod(F.xxhash64("msno"), F.lit(COUNTED_BUCKETS))
    )
    hot_buckets = (
        bucketed.groupBy("id_bucket")
        .agg(F.ceil(F.count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    return (
        bucketed.join(F.broadcast(hot_buckets), "id_bucket", "left")
        .withColumn("slice", F.expr("spark_partition_id() % coalesce(slices, 1)"))
        .drop("id_bucket", "slices")
    )


def prefilter_by_members(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Prefilter `facts` to `members` at the scan, without a shuffle. An exact semi-join must follow.

    `members` should be file-backed. The hashes of their ids are broadcast, so collisions can cause
    false positives. If there are too many members to broadcast, `facts` is returned unfiltered.
    """
    if members.count() > BROADCAST_HASHES:
        return facts
    hashes = members.select(F.xxhash64("msno").alias("wanted_hash"))
    return facts.join(
        F.broadcast(hashes), F.xxhash64("msno") == F.col("wanted_hash"), "left_semi"
    )


def explode_range(df: DataFrame, name: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Explode each row's inclusive range from `first_no` to `last_no` into the column `name`.

    Ranges are split into slices and repartitioned before the final explode, so the task that numbered
    a hot key does not also have to emit all its rows. The partition count is explicit because
    adaptive query execution would otherwise coalesce the partitions based on their size in bytes.
    """
    slice_end = f"least(slice_start + {slice_rows} - 1, last_no)"
    return (
        df.withColumn(
            "slice_start", F.expr(f"explode(sequence(first_no, last_no, {slice_rows}))")
        )
        .repartition(_get_shuffle_partitions(df), "msno", "slice_start")
        .withColumn(name, F.expr(f"explode(sequence(slice_start, {slice_end}))"))
        .drop("slice_start")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
