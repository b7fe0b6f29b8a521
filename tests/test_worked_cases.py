"""Test reports against hand-calculated results on a small dataset."""

from datetime import date
from functools import partial

import pytest

from lapsewatch.concurrency import run_concurrently
from lapsewatch.plans import listening, signals, subscriptions
from tests.support import assert_same_rows, make_transaction_row, write_tables

# The last transaction is on June 1. "steady" never churns, "returner" lapses for 60 days, "leaver" never resubscribes.
INPUT_TABLES = {
    "member_transactions": [
        make_transaction_row("steady", "20160101", "20160301"),
        make_transaction_row("steady", "20160311", "20160601", price=149),
        make_transaction_row("steady", "20160601", "20160701", price=149),
        make_transaction_row("returner", "20160111", "20160131"),
        make_transaction_row("returner", "20160331", "20160430"),
        make_transaction_row("leaver", "20160201", "20160211"),
    ],
    "members": [
        ("steady", 1, 31, "female", 7),
        ("returner", 1, 38, "female", 7),
        ("leaver", 1, 0, "Male", 7),
    ],
    "churn_labels": [("steady", 0), ("returner", 1)],
    "user_logs": [
        ("steady", "20160102", 1.0, 0.0, 0.0, 0.0, 3.0, 2.0, 50.0),
        ("returner", "20160112", 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 70.0),
        ("returner", "20160429", 2.0, 0.0, 0.0, 0.0, 0.0, 1.0, 10.0),
        ("returner", "20160429", 0.0, 0.0, 0.0, 0.0, 4.0, 2.0, 30.0),
        ("returner", "20160501", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
}

EXPECTED_ROWS = {
    subscriptions.subscription_spells: [
        ("steady", 1, date(2016, 1, 1), date(2016, 7, 1), 3),
        ("returner", 1, date(2016, 1, 11), date(2016, 1, 31), 1),
        ("returner", 2, date(2016, 3, 31), date(2016, 4, 30), 1),
        ("leaver", 1, date(2016, 2, 1), date(2016, 2, 11), 1),
    ],
    # The observation window ends on May 2, so the active spell is right-censored at day 122.
    subscriptions.subscription_survival: [
        (False, 10, 1, 0, 3, 2 / 3),
        (False, 20, 1, 0, 2, 1 / 3),
        (False, 122, 0, 1, 1, 1 / 3),
        (True, 30, 1, 0, 1, 0.0),
    ],
    # Grace periods expire on March 1, March 12 and May 30.
    subscriptions.win_back_rates: [
        (date(2016, 3, 1), 2, 1, 0.5, 30.0),
        (date(2016, 5, 1), 1, 0, 0.0, None),
    ],
    subscriptions.monthly_churn_rates: [
        (date(2016, 3, 1), 1, 0, 0.0),
        (date(2016, 4, 1), 1, 1, 1.0),
    ],
    subscriptions.cohort_retention: [
        *(
            (date(2016, 1, 1), month, 2, active, active / 2)
            for month, active in enumerate([2, 1, 2, 2, 1])
        ),
        *((date(2016, 2, 1), month, 1, 0, 0.0) for month in range(4)),
    ],
    signals.churn_by_demographics: [
        ("female", 30, 2, 34.5, 2, 1, 0.5),
        ("unknown", None, 1, None, 0, 0, None),
    ],
    listening.usage_before_expiry: [(1, 1, 2, 1, 40.0, 40.0)],
    listening.usage_share_stats: [
        ("steady", 1, 0.25, 0.0, *[0.0] * 6, 0.75, 0.0, 0.5, 0.0),
        ("returner", 2, 0.5, 0.5, *[0.0] * 6, 0.5, 0.5, 0.5, 0.0),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, source) -> dict:
    def collect_rows(job) -> list:
        return job(spark, source).collect()

    return dict(
        zip(
            EXPECTED_ROWS,
            run_concurrently(
                spark, [partial(collect_rows, job) for job in EXPECTED_ROWS]
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(results, job):
    assert_same_rows(results[job], EXPECTED_ROWS[job])


def test_lapse_length_is_days_from_expiry_to_next_transaction(spark, source):
    lapses_df = subscriptions.lapse_lengths(spark, source).select(
        "msno", "mean_lapse_days"
    )
    assert_same_rows(
        lapses_df.collect(), [("steady", 10.0), ("returner", 60.0), ("leaver", 0.0)]
    )


def test_feature_drift_is_fraction_of_increasing_minus_decreasing_pairs(spark, source):
    rows = signals.feature_drift(
        spark, source, date(2016, 1, 15), date(2016, 4, 15)
    ).collect()
    drift_by_slot = {row.slot_name: row.drift for row in rows}
    slot_names = (
        "plan_list_price",
        "transaction_month_1",
        "transaction_month_3",
        "bd",
        "total_secs",
    )
    assert [drift_by_slot[name] for name in slot_names] == [0.5, -1, 1, 0, 0]
