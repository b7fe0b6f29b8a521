"""Tests for large-scale code paths, forced on small inputs, and for the physical plans of the main jobs."""

import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import evaluation, features, lookback, skew, usage
from lapsewatch.operators.history import get_latest_transactions
from lapsewatch.plans import (
    deliveries,
    deliveries_sql,
    features_sql,
    listening,
    signals,
    subscriptions,
)
from lapsewatch.sources.inputs import Inputs
from lapsewatch.sources.schemas import LOGS, MEASURES
from lapsewatch.sources.scratch import create_small_dataframe
from tests.support import assert_same_rows, assert_same_table, run_sql, settings
from tests.support import make_log_row as log_row

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("hash_table_bytes", [0, 10_000], ids=["sorted", "hashed"])
def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(
    spark, hash_table_bytes
):
    facts = spark.range(60_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 'shared', string(id % 999)) AS msno"
    )
    members = facts.groupBy("msno").agg(
        F.count("*").alias("fact_rows"), F.max(F.hash("msno")).alias("payload")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined = skew.skew_join_by_member(
            facts, members, slice_rows=500, hash_table_bytes=hash_table_bytes
        )
        assert_same_table(joined, facts.join(members.drop("fact_rows"), "msno"))
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 60_000 / 4
        )


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges = create_small_dataframe(
        spark,
        [("a", 5, 10_004), ("b", 1, 1)],
        "msno string, first_no bigint, last_no bigint",
    )
    rows = skew.explode_range(ranges, "number", slice_rows=300).select(
        "msno", "number", F.spark_partition_id()
    )
    rows = rows.collect()
    assert sorted(row[:2] for row in rows) == [
        *(("a", number) for number in range(5, 10_005)),
        ("b", 1),
    ]
    assert len({row[2] for row in rows}) > 4


def test_distributed_roc_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), rng.randrange(2), rng.choice([0, rng.randrange(-80, 80)]))
        for _ in range(900)
    ]
    scored = create_small_dataframe(
        spark,
        [*rows, ("only_churners", 1, 4)],
        "model string, is_churn int, score bigint",
    )

    def compute_pairwise_auc(model: str) -> float:
        positives, negatives = (
            [score for *key, score in rows if key == [model, label]] for label in (1, 0)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        return u_statistic / (len(positives) * len(negatives))

    def count_at_or_below(threshold: int, label: int) -> int:
        return sum(
            model == "a" and is_churn == label and score <= threshold
            for model, is_churn, score in rows
        )

    with settings(spark, LARGE_SCALE_CONF):
        aucs = evaluation.roc_auc(scored, ["model"]).collect()
        curve = (
            evaluation.roc_curve(scored.where("model = 'a'"))
            .select("threshold", "tp", "fp")
            .collect()
        )
    assert_same_rows(
        aucs,
        [
            ("a", compute_pairwise_auc("a")),
            ("b", compute_pairwise_auc("b")),
            ("only_churners", None),
        ],
    )
    thresholds = {score for model, _, score in rows if model == "a"}
    assert_same_rows(
        curve,
        [
            (score, count_at_or_below(score, 1), count_at_or_below(score, 0))
            for score in thresholds
        ],
    )


def test_incremental_refresh_matches_sql_without_broadcast_joins(spark, messy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refreshed = deliveries.refresh_interval_features(spark, messy)
        assert_same_table(
            refreshed, run_sql(messy, deliveries_sql.REFRESHED_INTERVAL_FEATURES)
        )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_subset_features_match_full_feature_table(spark, messy, threshold):
    labels, *other_inputs = Inputs(spark, messy).histories
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        churners = features.feature_table_for_subset(
            labels.where("is_churn = 1"), *other_inputs
        )
        assert_same_table(
            churners,
            run_sql(messy, f"FROM ({features_sql.FEATURE_TABLE}) WHERE is_churn = 1"),
        )


def test_large_constant_values_have_zero_stddev_and_trend(spark):
    rows = [
        log_row("a", f"201702{day:02}", seconds=4294967.296)
        for day in (1, 1, 1, 2, 7, 7, 28)
    ]
    logs = create_small_dataframe(spark, rows, LOGS.history_schema)
    direct = lookback.summarize_lookback(logs).first()
    from_moments = lookback.compute_stats_from_moments(
        lookback.compute_daily_moments(logs)
    ).first()
    assert (
        max(
            direct.total_secs_std,
            abs(direct.total_secs_trend),
            from_moments.total_secs_std,
        )
        < 1e-9
    )


def test_daily_moments_are_aggregated_after_shuffle(spark, capsys):
    logs = create_small_dataframe(
        spark, [log_row("a", "20170201"), log_row("b", "20170202")], LOGS.history_schema
    )
    nodes = get_query_plan(lookback.compute_daily_moments(logs), capsys).split("\n\n")
    shuffles = [node for node in nodes if "hashpartitioning(msno" in node]
    assert (
        len(shuffles) == 1 and "total_secs#" in shuffles[0] and "m2#" not in shuffles[0]
    )


def test_salted_moments_are_exact_and_distribute_hot_key(spark):
    # Dates increase across partitions, so the salt buckets have different max dates.
    logs = spark.range(20_000, numPartitions=20).selectExpr(
        "if(id % 2 = 0, 'shared', string(id % 100)) AS msno",
        "date_add(DATE '2016-09-01', int(id div 100)) AS log_date",
        *(
            f"double(nullif(id % {7 + i}, 0)) AS {name}"
            for i, name in enumerate(MEASURES)
        ),
    )
    with settings(spark, LARGE_SCALE_CONF):
        moments = lookback.compute_daily_moments(
            logs, lookback.LOOKBACK_DAYS, slice_rows=1_000
        )
        assert_same_table(
            lookback.compute_stats_from_moments(moments),
            lookback.compute_lookback_stats(logs),
        )
        assert moments.where("msno != 'shared'").count() == 50 * lookback.LOOKBACK_DAYS
        member_partitions = (
            moments.select("msno", F.spark_partition_id()).distinct().collect()
        )
        assert sum(msno == "shared" for msno, _ in member_partitions) > 3


@pytest.mark.parametrize(
    "job",
    [
        subscriptions.early_renewal_days,
        subscriptions.monthly_churn_rates,
        subscriptions.cohort_retention,
        listening.usage_by_subscription_period,
        signals.feature_roc_auc,
        signals.churn_by_segment,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small, capsys, job
):
    plan = get_query_plan(job(spark, small), capsys)
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")
    )


def test_feature_table_scans_each_input_once_with_column_pruning(spark, small, capsys):
    plan = get_query_plan(
        features.feature_table(*Inputs(spark, small).histories), capsys
    )
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 4
    assert "ReadSchema: struct<msno:string,total_secs:double>" in scans
    assert not any(name in scan for scan in scans for name in ("gender", "amount_paid"))


def test_per_member_aggregates_use_partial_aggregation_and_single_shuffle(
    spark, small, capsys
):
    inputs = Inputs(spark, small)
    for df in (
        get_latest_transactions(inputs.transactions),
        usage.compute_measure_sums(inputs.logs),
    ):
        plan = get_query_plan(df, capsys)
        assert plan.count("hashpartitioning") == 1 and "partial_" in plan
