"""Tests for the join, slicing and prefix scan helpers shared by the operators."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import lookup, workers
from lapsewatch.llm.columns import prefix_scan
from lapsewatch.sources.scratch import create_small_dataframe
from tests.support import settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "SLICE_ROWS", 100)
    df = spark.range(6_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "'mine' AS _slice", "0 AS value"
    )
    values = {None: "hot", **{key: str(key) for key in range(1, 5_000)}}
    lookup_df = create_small_dataframe(spark, values.items(), "key long, value string")
    with settings(spark, LARGE_DATA_CONF):
        joined = (
            lookup.lookup_join(df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    keys = [key if key % 2 else None for key in range(6_000)]
    expected = Counter(
        (key, "mine", values.get(key)) for key in keys if how == "left" or key in values
    )
    assert Counter(row[:3] for row in joined) == expected
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 3


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BITMAP_WORDS", 256)
    df = spark.range(20_000).selectExpr(
        "id", "struct(nullif(id, 0) AS id) AS key", "'mine' AS _bits"
    )
    result = lookup.bitmap_prefilter(df, df.filter("id % 20 = 0"), "key").collect()
    assert {row.id for row in result} >= set(range(0, 20_000, 20))
    assert len(result) < 2_500 and {row["_bits"] for row in result} == {"mine"}


def test_slices_preserve_values_and_order(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_LENGTH", 10)
    texts = ["abcd", "", "efgh", "x" * 30, "ij", None, "klmnopq"]
    chunks = [chunk.to_pylist() for chunk in workers.slices(pa.array(texts))]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_prefix_scan_computes_running_totals_for_any_array_length(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 2, 3, 7, 8, 9, 100)]
    df = create_small_dataframe(
        spark, [(array,) for array in arrays], "numbers array<int>"
    )
    totals = df.select(
        prefix_scan(F.col("numbers"), lambda left, right: left + right)
    ).collect()
    assert [row[0] for row in totals] == [list(accumulate(array)) for array in arrays]
