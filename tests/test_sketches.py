"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from lapsewatch.operators import sketches
from lapsewatch.plans import profiles
from lapsewatch.plans.listening_sql import TYPED_LOGS
from lapsewatch.plans.subscriptions_sql import TYPED_TRANSACTIONS
from lapsewatch.sources.schemas import MEASURES
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["medium", "messy", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.03 * exact


def test_distinct_counts(spark, tables):
    queries = {
        ("members", "msno"): "SELECT msno FROM members",
        ("members", "city"): "SELECT city FROM members",
        ("members", "register_via"): "SELECT register_via FROM members",
        ("churn_labels", "msno"): "SELECT msno FROM churn_labels",
        ("member_transactions", "msno"): "SELECT msno FROM member_transactions",
        (
            "member_transactions",
            "payment_method_id",
        ): "SELECT payment_method_id FROM member_transactions",
        (
            "member_transactions",
            "member_day",
        ): f"SELECT msno, transaction_date FROM ({TYPED_TRANSACTIONS})",
        ("user_logs", "msno"): "SELECT msno FROM user_logs",
        ("user_logs", "member_day"): f"SELECT msno, log_date FROM ({TYPED_LOGS})",
    }
    rows = profiles.approx_distinct_profile(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(queries)
    for row in rows:
        values = (
            run_sql(tables, queries[row.table_name, row.subject])
            .drop_null()
            .to_pandas()
        )
        assert row.value_rows == len(values) and is_close(
            row.distinct_estimate, len(values.drop_duplicates())
        )


def test_quantiles_are_observed_values_within_rank_error(spark, tables):
    logs = run_sql(
        tables, "SELECT * EXCLUDE (msno, log_date) FROM user_logs"
    ).to_pandas()
    rows = profiles.approx_usage_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, p) for name in sorted(logs) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for row in rows:
        values = logs[row.measure][np.isfinite(logs[row.measure])]
        assert row.value_count == len(values)
        if values.empty:
            assert row.estimate is None
        else:
            min_rank = 100 * (values < row.estimate).mean()
            max_rank = 100 * (values <= row.estimate).mean()
            assert (
                min_rank < max_rank
                and min_rank - 0.1 <= row.percentile <= max_rank + 0.1
            )


def test_active_listeners(spark, tables):
    sql = f"""
        WITH logs AS ({TYPED_LOGS}), pairs AS MATERIALIZED (SELECT DISTINCT hash(msno) AS id, log_date FROM logs)
        SELECT log_date, count(*) AS log_rows, count(DISTINCT msno) AS daily,
               (SELECT count(DISTINCT id) FROM pairs
                WHERE pairs.log_date BETWEEN logs.log_date - 59 AND logs.log_date) AS recent
        FROM logs WHERE log_date IS NOT NULL GROUP BY log_date ORDER BY log_date"""
    rows = sorted(profiles.approx_active_listeners(spark, tables).collect())
    for row, exact in zip(rows, run_sql(tables, sql).to_pylist(), strict=True):
        assert (row.log_date, row.log_rows) == (exact["log_date"], exact["log_rows"])
        assert is_close(row.daily_listeners, exact["daily"]) and is_close(
            row.listeners_60d, exact["recent"]
        )


def test_quantiles_are_accurate_with_disjoint_partition_ranges(spark):
    logs = spark.range(1_000_000, numPartitions=40).selectExpr(
        *(f"double(id) AS {name}" for name in MEASURES)
    )
    for row in sketches.estimate_usage_quantiles(logs).collect():
        assert (
            row.value_count == 1_000_000
            and abs(row.estimate - 10_000 * row.percentile) <= 1_000
        )


def test_empty_logs_return_no_heavy_listeners(spark, empty):
    assert profiles.approx_heavy_listeners(spark, empty).collect() == []


def test_finds_heavy_listeners_when_cardinality_exceeds_sketch_capacity(spark):
    logs = spark.range(200_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 1000 = 0 THEN 'just_enough' WHEN id % 1000 = 1 AND id > 1 THEN 'one_short'
                WHEN id % 4 = 2 THEN 'shared' ELSE string(id) END AS msno"""
    )
    assert_same_rows(
        sketches.find_heavy_listeners(logs).collect(),
        [("just_enough", 200, 200_000), ("shared", 50_000, 200_000)],
    )
