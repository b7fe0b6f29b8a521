"""Build the feature table: one row per member, joined from profile, transaction and listening data.

Both large inputs are aggregated to one row per member before any join, so the joins have no skew and
reuse the partitioning produced by those aggregations.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import day_literal, filter_on_or_before
from lapsewatch.operators.history import (
    PLAN_COLUMNS,
    collapse_tied_transactions,
    get_latest_transactions,
)
from lapsewatch.operators.intervals import summarize_history
from lapsewatch.operators.lookback import (
    SHARE_COLUMNS,
    STAT_COLUMNS,
    TREND_COLUMNS,
    summarize_lookback,
)
from lapsewatch.operators.skew import prefilter_by_members
from lapsewatch.operators.subscriptions import (
    derive_labels,
    subscription_length_columns,
)
from lapsewatch.operators.usage import (
    listening_totals,
    compute_member_activity,
    compute_totals_as_of,
)
from lapsewatch.sources.schemas import INTERVAL_COLUMNS, MEASURES, INTERVAL_TYPES
from lapsewatch.sources.scratch import materialize

PROFILE_COLUMNS = ("city", "bd", "register_via")
FEATURE_COLUMNS = (
    *PROFILE_COLUMNS,
    *PLAN_COLUMNS,
    "is_auto_renew",
    "is_cancel",
    "transaction_month",
    *INTERVAL_COLUMNS,
    "total_secs",
    "log_count",
)
MEMBER_FEATURE_COLUMNS = (
    *FEATURE_COLUMNS,
    "transaction_date",
    "membership_expire_date",
)

_SUBSCRIPTION_DETAILS = (
    *(f"{interval_type}_std" for interval_type in INTERVAL_TYPES),
    "length_days",
    "expiry_month",
    "mean_lapse_days",
)
# Columns added by the extended feature table, and the extended model's inputs after the standard vector slots.
EXTENDED_COLUMNS = (
    *_SUBSCRIPTION_DETAILS,
    *(f"{measure}_{stat}" for measure in MEASURES for stat in ("mean", "std", "trend")),
)
EXTENDED_SLOTS = (*_SUBSCRIPTION_DETAILS, *STAT_COLUMNS, *SHARE_COLUMNS, *TREND_COLUMNS)


def filter_known_labels(labels: DataFrame) -> DataFrame:
    """Keep members with a known label: 1 for churn, 0 for retention."""
    return labels.select("msno", "is_churn").filter("is_churn IN (0, 1)")


def listener_profiles(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the non-transaction features for members with both a profile and listening totals."""
    return members.select("msno", *PROFILE_COLUMNS).join(totals, "msno")


def transaction_summary(
    transactions: DataFrame, intervals: DataFrame | None = None
) -> DataFrame:
    """Return each member's latest transaction and interval features, using precomputed `intervals` if given."""
    if intervals is None:
        return summarize_history(collapse_tied_transactions(transactions))
    return get_latest_transactions(transactions).join(intervals, "msno")


def member_features(profiles: DataFrame, summary: DataFrame) -> DataFrame:
    """Return features and the latest transaction's dates for every member in both inputs, labelled or not."""
    return _join_features(profiles, summary).select("msno", *MEMBER_FEATURE_COLUMNS)


def attach_labels(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join labels to features, keeping only members with a known label."""
    return (
        filter_known_labels(labels)
        .join(features, "msno")
        .select("msno", "is_churn", *FEATURE_COLUMNS)
    )


def feature_table(
    labels: DataFrame,
    members: DataFrame,
    transactions: DataFrame,
    logs: DataFrame,
    intervals: DataFrame | None = None,
) -> DataFrame:
    """Build one row per labelled member with a profile, a dated transaction and any log. Ages are not cleaned."""
    profiles = listener_profiles(members, listening_totals(logs))
    return attach_labels(
        labels, member_features(profiles, transaction_summary(transactions, intervals))
    )


def feature_table_for_subset(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Build the same rows as `feature_table`, faster when the labels cover only a small subset of members.

    Other members are filtered out at scan time where possible, and always before histories are summarized.
    """
    labels = materialize(labels)
    totals = listening_totals(prefilter_by_members(logs, labels)).join(
        labels, "msno", "left_semi"
    )
    return attach_labels(
        labels,
        member_features(
            listener_profiles(members, totals),
            transaction_summary_for_members(transactions, labels),
        ),
    )


def transaction_summary_for_members(
    transactions: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute `transaction_summary` for the members in a materialized table."""
    entries = collapse_tied_transactions(prefilter_by_members(transactions, members))
    return summarize_history(entries.join(members, "msno", "left_semi"))


def extended_member_features(
    members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Compute FEATURE_COLUMNS and EXTENDED_SLOTS for every member, labelled or not."""
    activity = materialize(compute_member_activity(logs))
    return (
        _join_features(
            listener_profiles(members, activity), transaction_summary(transactions)
        )
        .withColumns(
            subscription_length_columns("transaction_date", "membership_expire_date")
        )
        .join(summarize_lookback(logs, activity=activity), "msno", "left")
        .select("msno", *FEATURE_COLUMNS, *EXTENDED_SLOTS)
    )


def extended_feature_table(
    labels: DataFrame, members: DataFrame, transactions: DataFrame, logs: DataFrame
) -> DataFrame:
    """Build the feature table plus true gap standard deviations, subscription length, lapses and lookback stats."""
    labelled = filter_known_labels(labels).join(
        extended_member_features(members, transactions, logs), "msno"
    )
    return labelled.select("msno", "is_churn", *FEATURE_COLUMNS, *EXTENDED_COLUMNS)


def features_as_of(
    members: DataFrame, transactions: DataFrame, totals: DataFrame, cutoff: date
) -> DataFrame:
    """Compute point-in-time features. `totals` comes from `compute_totals_by_cutoff`, so cutoffs can share a scan."""
    profiles = listener_profiles(members, compute_totals_as_of(totals, cutoff))
    return member_features(
        profiles,
        transaction_summary(
            filter_on_or_before(transactions, "transaction_date", cutoff)
        ),
    )


def feature_table_as_of(
    members: DataFrame, transactions: DataFrame, totals: DataFrame, cutoff: date
) -> DataFrame:
    """Build a leakage-free feature table from `features_as_of` the cutoff and labels derived from later events."""
    return attach_labels(
        derive_labels(transactions, cutoff),
        features_as_of(members, transactions, totals, cutoff),
    )


def filter_active_subscribers(features: DataFrame, cutoff: date) -> DataFrame:
    """Keep `member_features` rows with an active subscription on `cutoff`, renaming the expiry to `expire_date`."""
    renamed = features.withColumnRenamed("membership_expire_date", "expire_date")
    return renamed.filter(F.col("expire_date") >= day_literal(cutoff))


def feature_snapshot(entries: DataFrame, totals: DataFrame, cutoff: date) -> DataFrame:
    """Compute interval and listening features as of `cutoff`, from history entries and `compute_totals_by_cutoff`."""
    return (
        summarize_history(filter_on_or_before(entries, "transaction_date", cutoff))
        .join(compute_totals_as_of(totals, cutoff), "msno", "left")
        .select(
            day_literal(cutoff).alias("snapshot_date"),
            "msno",
            *INTERVAL_COLUMNS,
            "total_secs",
            "log_count",
        )
        .fillna({"total_secs": 0.0, "log_count": 0})
    )


def _join_features(profiles: DataFrame, summary: DataFrame) -> DataFrame:
    return profiles.join(summary, "msno").withColumn(
        "transaction_month", F.month("transaction_date")
    )
