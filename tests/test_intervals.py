"""Tests for renewal, suspension and early-renewal gaps, using hand-computed cases and large single-member histories."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, pstdev

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.operators import history, intervals
from lapsewatch.sources.schemas import TRANSACTIONS
from lapsewatch.sources.scratch import create_small_dataframe
from tests.support import assert_same_rows, make_transaction_row

TRANSACTION_ROWS = [
    make_transaction_row("regular", "20170301", "20170401"),
    make_transaction_row("regular", "20170130", "20170303"),
    make_transaction_row("regular", "20161221", "20170131"),
    make_transaction_row("single", "20170210", "20170312", auto_renew=0),
    make_transaction_row("cancels", "20170220", "20170220", cancel=1),
    make_transaction_row("cancels", "20170201", "20170303"),
    make_transaction_row("cancels", "20170110", "20170209", auto_renew=0),
    make_transaction_row("cancels", "20161201", "20161231"),
    make_transaction_row("cancels", "20161121", "20161121", cancel=1),
    make_transaction_row("skips_one", "20170301", "20170331"),
    make_transaction_row("skips_one", "20170115", "20170214"),
    make_transaction_row("skips_one", "20161201", "20170310"),
    make_transaction_row("same_day", "20170201", "20170303"),
    make_transaction_row("same_day", "20170201", "20170201", cancel=1),
    make_transaction_row("same_day", "20170102", "20170201"),
    *[make_transaction_row("repeats", "20170201", "20170303")] * 2,
    *[make_transaction_row("repeats", "20170110", "20170209")] * 2,
    make_transaction_row("repeats", "20170110", "20170117"),
    make_transaction_row("undated", "20170231", "20170331"),
]

# The renewal, suspension and early-renewal gaps of each member, newest first.
EXPECTED_GAPS = {
    "regular": ([30, 40], [], [2, 1]),
    "single": ([], [], []),
    "cancels": ([19, 62], [41, 50], [11]),
    "skips_one": ([45, 45], [], [9]),
    "same_day": ([30], [0], []),
    "repeats": ([0, 22, 0, 0], [], [30, 8, 30, 7]),
}


def make_feature_row(msno: str, gap_lists) -> tuple:
    summaries = [
        (float(gaps[0]), fmean(gaps), math.sqrt(fmean(gaps))) if gaps else (0.0,) * 3
        for gaps in gap_lists
    ]
    return (msno, *(value for summary in summaries for value in summary))


@pytest.fixture
def transactions(spark):
    return create_small_dataframe(spark, TRANSACTION_ROWS, TRANSACTIONS.history_schema)


def test_gap_lists_match_expected_values(transactions):
    gap_dfs = (
        intervals.compute_event_gaps(transactions, "renewal"),
        intervals.compute_event_gaps(transactions, "suspension"),
        intervals.compute_early_renewal_gaps(transactions),
    )
    for index, gap_df in enumerate(gap_dfs):
        actual = defaultdict(list)
        for row in sorted(gap_df.collect()):
            actual[row.msno].append((row.gap_no, row.gap_days))
        assert actual == {
            msno: list(enumerate(gaps[index], start=1))
            for msno, gaps in EXPECTED_GAPS.items()
            if gaps[index]
        }


def test_interval_features_are_latest_gap_mean_and_sqrt_mean(transactions):
    expected = [
        make_feature_row(msno, gap_lists) for msno, gap_lists in EXPECTED_GAPS.items()
    ]
    assert_same_rows(intervals.interval_features(transactions).collect(), expected)


def test_deviations_distinguish_no_gaps_from_zero_day_gap(transactions):
    def summarize(gaps: list[int]) -> tuple:
        return (len(gaps), fmean(gaps), pstdev(gaps)) if gaps else (0, 0.0, 0.0)

    expected = [
        (msno, *(value for gaps in gap_lists for value in summarize(gaps)))
        for msno, gap_lists in EXPECTED_GAPS.items()
    ]
    assert_same_rows(
        intervals.compute_interval_deviations(transactions).collect(), expected
    )


def compute_reference_gaps(rows: list[tuple]) -> list[list[int]]:
    """Compute renewal, suspension and early-renewal gaps sequentially from (day, expiry, is_cancel, is_auto_renew) rows."""
    latest, *older = sorted(
        rows,
        key=lambda row: [-99 if value is None else value for value in row],
        reverse=True,
    )
    renewals = [row for row in older if row[2:] == (0, 1)]
    suspensions = [row for row in older if row[2] == 1 or row[3] == 0]
    gaps = [
        [newer[0] - row[0] for newer, row in pairwise([latest, *events])]
        for events in (renewals, suspensions)
    ]
    anchor_day, early_renewal_gaps = latest[0], []
    for day, expiry, _, _ in renewals:
        if expiry is not None and expiry > anchor_day:
            early_renewal_gaps.append(expiry - anchor_day)
            anchor_day = day
    return [*gaps, early_renewal_gaps]


FLAGS_STRATEGY = st.sampled_from(
    [(0, 1)] * 6 + [(1, 1), (0, 0), (None, 1), (0, None), (2, 0), (-1, 1)]
)
DAYS_STRATEGY = st.tuples(st.integers(1, 6), st.sampled_from([*range(1, 10), None]))
ROW_STRATEGY = st.builds(
    lambda days, flags: days + flags, DAYS_STRATEGY, FLAGS_STRATEGY
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=12), min_size=60, max_size=60)
)
def test_interval_features_match_reference_implementation(spark, histories):
    rows = [
        make_transaction_row(
            str(member), f"2017010{day}", f"2017010{expiry}", auto_renew, cancel
        )
        for member, rows in enumerate(histories)
        for day, expiry, cancel, auto_renew in rows
    ]
    features_df = intervals.interval_features(
        create_small_dataframe(spark, rows, TRANSACTIONS.history_schema)
    )
    expected = [
        make_feature_row(str(member), compute_reference_gaps(rows))
        for member, rows in enumerate(histories)
    ]
    assert_same_rows(features_df.collect(), expected)


def test_skewed_member_rows_are_preaggregated_and_spread_across_partitions(spark):
    days, rows_per_day = 500, 2_000
    skewed_df = spark.range(days * rows_per_day).selectExpr(
        "'shared' AS msno",
        *(f"1 AS {name}" for name in (*history.PLAN_COLUMNS, "is_auto_renew")),
        "0 AS is_cancel",
        f"date_add(DATE '2015-01-01', int(id % {days})) AS transaction_date",
        f"date_add(DATE '2015-01-31', int(id % {days})) AS membership_expire_date",
    )
    assert history.collapse_tied_transactions(skewed_df).count() == days

    summary = intervals.compute_interval_deviations(skewed_df).first()
    gap_count = days * rows_per_day - 1
    assert (summary.renewal_count, summary.early_renewal_count) == (
        gap_count,
        gap_count,
    )
    assert summary.renewal_mean == pytest.approx((days - 1) / gap_count)
    assert summary.early_renewal_mean == pytest.approx(
        30 - (days - 1) / gap_count, rel=1e-12
    )

    partition_stats = (
        history.build_member_history(skewed_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("seq_no"))
        .collect()
    )
    assert (
        sum(stats[2] for stats in partition_stats)
        == (gap_count + 1) * (gap_count + 2) // 2
    )
    assert max(stats[1] for stats in partition_stats) < days * rows_per_day / 5


def test_early_renewal_gaps_cover_decades_of_daily_transactions(spark):
    rows = [
        (day, day + (9 if day % 3 == 0 else day % 2), 0, 1) for day in range(30_000)
    ]
    transactions_df = create_small_dataframe(
        spark, rows, "day int, expiry int, is_cancel int, is_auto_renew int"
    ).selectExpr(
        "'shared' AS msno",
        *(f"1 AS {name}" for name in history.PLAN_COLUMNS),
        "is_cancel",
        "is_auto_renew",
        "date_from_unix_date(day) AS transaction_date",
        "date_from_unix_date(expiry) AS membership_expire_date",
    )
    actual = (
        intervals.compute_early_renewal_gaps(transactions_df)
        .toArrow()
        .sort_by("gap_no")
    )
    expected_gaps = compute_reference_gaps(rows)[2]
    assert actual["gap_days"].to_pylist() == expected_gaps
    assert actual["gap_no"].to_pylist() == list(range(1, len(expected_gaps) + 1))
