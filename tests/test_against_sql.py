"""Tests comparing each job that has an exact result against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.plans import (
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    listening,
    listening_sql,
    profiles,
    profiles_sql,
    signals,
    signals_sql,
    subscriptions,
    subscriptions_sql,
)
from lapsewatch.streaming import listening as live_listening
from lapsewatch.streaming import listening_sql as live_listening_sql
from lapsewatch.streaming import subscriptions as live_subscriptions
from lapsewatch.streaming import subscriptions_sql as live_subscriptions_sql
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    subscriptions.subscription_interval_features: subscriptions_sql.INTERVAL_FEATURES,
    subscriptions.member_history: subscriptions_sql.MEMBER_HISTORY,
    subscriptions.latest_transaction: subscriptions_sql.LATEST_TRANSACTION,
    subscriptions.renewal_gaps: subscriptions_sql.RENEWAL_GAPS,
    subscriptions.suspension_gaps: subscriptions_sql.SUSPENSION_GAPS,
    subscriptions.early_renewal_days: subscriptions_sql.EARLY_RENEWAL_DAYS,
    subscriptions.interval_deviations: subscriptions_sql.INTERVAL_DEVIATIONS,
    subscriptions.lapse_lengths: subscriptions_sql.LAPSE_LENGTHS,
    subscriptions.current_subscription: subscriptions_sql.CURRENT_SUBSCRIPTION,
    subscriptions.derive_churn_labels: subscriptions_sql.DERIVED_LABELS,
    subscriptions.subscription_spells: subscriptions_sql.SUBSCRIPTION_SPELLS,
    subscriptions.subscription_survival: subscriptions_sql.SPELL_SURVIVAL,
    subscriptions.monthly_churn_rates: subscriptions_sql.MONTHLY_CHURN_RATES,
    subscriptions.win_back_rates: subscriptions_sql.WIN_BACK_RATES,
    subscriptions.cohort_retention: subscriptions_sql.COHORT_RETENTION,
    listening.usage_totals: listening_sql.USAGE_TOTALS,
    listening.usage_means: listening_sql.USAGE_MEANS,
    listening.usage_lookback_rows: listening_sql.LOOKBACK_ROWS,
    listening.usage_lookback_stats: listening_sql.LOOKBACK_STATS,
    listening.usage_share_stats: listening_sql.LOOKBACK_SHARES,
    listening.usage_trends: listening_sql.LOOKBACK_TRENDS,
    listening.usage_by_subscription_period: listening_sql.USAGE_BY_PERIOD,
    listening.usage_before_expiry: listening_sql.USAGE_BEFORE_EXPIRY,
    profiles.data_profile_report: profiles_sql.DATA_PROFILE,
    profiles.category_domains: profiles_sql.CATEGORY_DOMAINS,
    profiles.validate_feature_inputs: profiles_sql.INPUT_VALIDATION,
    profiles.join_attrition: profiles_sql.JOIN_ATTRITION,
    profiles.approx_heavy_listeners: profiles_sql.HEAVY_LISTENERS,
    ingest.ingest_members: ingest_sql.ACCEPTED_MEMBERS,
    ingest.ingest_churn_labels: ingest_sql.ACCEPTED_LABELS,
    ingest.ingest_transactions: ingest_sql.ACCEPTED_TRANSACTIONS,
    ingest.ingest_user_logs: ingest_sql.ACCEPTED_LOGS,
    ingest.quarantine_bad_lines: ingest_sql.REJECTED_LINES,
    deliveries.upsert_members: deliveries_sql.MERGED_MEMBERS,
    deliveries.merge_transactions: deliveries_sql.MERGED_TRANSACTIONS,
    deliveries.merge_usage_totals: deliveries_sql.MERGED_USAGE_TOTALS,
    deliveries.refresh_interval_features: deliveries_sql.REFRESHED_INTERVAL_FEATURES,
    deliveries.refresh_feature_table: deliveries_sql.REFRESHED_FEATURE_TABLE,
    features.churn_feature_table: features_sql.FEATURE_TABLE,
    features.extended_feature_table: features_sql.EXTENDED_FEATURE_TABLE,
    features.point_in_time_training_set: features_sql.POINT_IN_TIME_TABLE,
    features.backfill_monthly_snapshots: features_sql.MONTHLY_SNAPSHOTS,
    features.encode_member_profiles: features_sql.ENCODED_PROFILES,
    features.encode_latest_transactions: features_sql.ENCODED_TRANSACTIONS,
    features.churn_feature_vectors: features_sql.NONZERO_SLOTS,
    features.downsample_retained: features_sql.KEPT_MEMBERS,
    features.train_test_split: features_sql.MEMBER_SPLITS,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.standardize_features: features_sql.STANDARDIZED_SLOTS,
    features.libsvm_round_trip: features_sql.SLOT_SUMMARY_BY_LABEL,
    signals.churn_by_segment: signals_sql.CHURN_BY_SEGMENT,
    signals.churn_by_demographics: signals_sql.CHURN_BY_DEMOGRAPHICS,
    signals.flag_rule_error: signals_sql.FLAG_RULE_ERRORS,
    signals.listening_roc_curve: signals_sql.LISTENING_ROC_CURVE,
    signals.feature_roc_auc: signals_sql.SLOT_AUC,
    signals.label_correlation: signals_sql.LABEL_CORRELATION,
    signals.feature_drift: signals_sql.SLOT_DRIFT,
    signals.index_categorical_slots: signals_sql.CATEGORICAL_VALUES,
    live_listening.stream_ingest_user_logs: live_listening_sql.LOG_FILE_SUMMARY,
    live_listening.stream_usage_totals: live_listening_sql.TOTALS_WITH_LAST_DAY,
    live_listening.stream_daily_usage: live_listening_sql.DAILY_USAGE,
    live_listening.stream_usage_lookback: listening_sql.LOOKBACK_STATS,
    live_subscriptions.stream_latest_transaction: subscriptions_sql.LATEST_TRANSACTION,
    live_subscriptions.stream_interval_features: subscriptions_sql.INTERVAL_FEATURES,
    live_subscriptions.stream_churn_events: live_subscriptions_sql.CHURN_EVENTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons to a thread pool, since running such small jobs serially leaves most cores idle."""

    def assert_matches_sql(job, data_dir: str) -> None:
        assert_same_table(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(7) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                assert_matches_sql, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "messy", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
