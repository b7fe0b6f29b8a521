"""Skew-tolerant lookup joins for large DataFrames in which one key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.columns import unique_column_name
from lapsewatch.sources.scratch import materialize

# The broadcast size threshold, and the estimated per-field overhead excluding string or binary content.
BROADCAST_BYTES = 32 << 20
FIELD_BYTES = 16

# Number of 64-bit words in a key bitmap. The words and their indices fit within BROADCAST_BYTES.
BITMAP_WORDS = 1 << 20

# The target rows per salt bucket is the larger of SLICE_ROWS and the total row count divided by MAX_SLICES.
# Fewer than MAX_SLICES keys can therefore need more than one bucket.
SLICE_ROWS = 100_000
MAX_SLICES = 20_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` onto `rows` with a null-safe "left" or "inner" join.

    The table's non-key columns replace columns of the same name in `rows`.

    The table is read more than once, so it should be file-backed. It is broadcast if its estimated size
    is small enough. Otherwise rows with skewed keys are salted by input partition id, and the table's
    rows for those keys are replicated for every salt value. An inner join first prefilters the rows
    with a bitmap of the table's keys, so that the rows it rules out are never shuffled.
    """
    key, n_salts, salt = (
        unique_column_name(prefix, rows, table)
        for prefix in ("_key", "_slices", "_slice")
    )
    value_cols = [name for name in table.columns if name not in keys]
    keyed_rows = rows.withColumn(key, F.struct(*keys)).drop(*value_cols)
    keyed_table = table.select(F.struct(*keys).alias(key), *value_cols)
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return keyed_rows.join(F.broadcast(keyed_table), key, how).drop(key)

    if how == "inner":
        keyed_rows = bitmap_prefilter(keyed_rows, keyed_table, key)
    counts = materialize(keyed_rows.groupBy(key).count())
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(SLICE_ROWS, total_rows / MAX_SLICES)
    skewed_keys = counts.select(
        key, F.ceil(F.col("count") / rows_per_salt).alias(n_salts)
    ).filter(F.col(n_salts) > 1)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(skewed_keys), key, "left").withColumn(
            n_salts, F.coalesce(n_salts, F.lit(1))
        )

    salted = with_salt_count(keyed_rows).withColumn(
        salt, F.spark_partition_id() % F.col(n_salts)
    )
    replicated = with_salt_count(keyed_table).withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.col(n_salts) - 1))
    )
    return (
        salted.drop(n_salts)
        .join(replicated.drop(n_salts), [key, salt], how)
        .drop(key, salt)
    )


def bitmap_prefilter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` is in `table`, plus some false positives, without shuffling `rows`.

    The bitmap has a fixed size, so the false positive rate grows by about 1.5% per million keys.
    """
    word, bits = (
        unique_column_name(prefix, rows, table) for prefix in ("_word", "_bits")
    )
    word_idx = F.shiftrightunsigned(F.xxhash64(key), 6) % BITMAP_WORDS
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        table.groupBy(word_idx.alias(word)).agg(F.bit_or(bit_mask).alias(bits))
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_idx == F.col(word)) & (bit_mask.bitwiseAND(F.col(bits)) != 0),
        "semi",
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    row_bytes = F.lit(FIELD_BYTES * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0
