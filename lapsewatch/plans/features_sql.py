"""DuckDB SQL equivalents of the feature jobs."""

from lapsewatch.plans import listening_sql, subscriptions_sql
from lapsewatch.plans.listening_sql import TYPED_LOGS, finite_sum_sql
from lapsewatch.plans.subscriptions_sql import (
    TYPED_TRANSACTIONS,
    derived_labels,
    gap_statistics_sql,
    interval_features,
)
from lapsewatch.sources.schemas import INTERVAL_COLUMNS, MEASURES

_INTERVAL_SELECT_LIST = ", ".join(INTERVAL_COLUMNS)
_CHANNEL_INDEX = (
    "coalesce(list_position([9, 3, 4, 7, 16, 13, 10], register_via) - 1, 7)::INT"
)
_SLOT_ENTRIES = {
    "if(city BETWEEN 1 AND 22, city - 1, NULL)": "1",
    "22": "bd",
    f"23 + {_CHANNEL_INDEX}": "1",
    "if(payment_method_id BETWEEN 1 AND 42, 30 + payment_method_id, NULL)": "1",
    "73": "payment_plan_days",
    "74": "plan_list_price",
    "75": "is_auto_renew",
    "76": "is_cancel",
    "76 + transaction_month": "1",
    **{str(slot): column for slot, column in enumerate(INTERVAL_COLUMNS, start=89)},
    "98": "total_secs",
    "99": "log_count",
}


def listening_totals(logs_query: str) -> str:
    """Build a query for each member's total listening seconds and log row count."""
    return f"SELECT msno, {finite_sum_sql('total_secs')} AS total_secs, count(*) AS log_count FROM ({logs_query}) GROUP BY msno"


def feature_table(
    labels_query: str, members_query: str, transactions_query: str, logs_query: str
) -> str:
    """Build the feature table query from the four inputs. Transaction dates must already be parsed."""
    return f"""
    SELECT msno, is_churn, city, bd, register_via, payment_method_id, payment_plan_days, plan_list_price,
           is_auto_renew, is_cancel, month(transaction_date)::INT AS transaction_month, {_INTERVAL_SELECT_LIST},
           total_secs, log_count
    FROM ({labels_query})
    JOIN ({members_query}) USING (msno)
    JOIN ({gap_statistics_sql(transactions_query)}) USING (msno)
    JOIN ({listening_totals(logs_query)}) USING (msno)
    WHERE is_churn IN (0, 1)"""


def all_slots_sql(features_query: str) -> str:
    """Build a query that explodes a feature table into one row per example and slot, including zeros."""
    return f"""
    WITH listed AS MATERIALIZED ({_nonzero_slots_sql(features_query)})
    SELECT msno, slot, is_churn, coalesce(value, 0) AS value
    FROM (SELECT msno, is_churn, unnest(range(105))::INT AS slot FROM (SELECT DISTINCT msno, is_churn FROM listed))
    LEFT JOIN listed USING (msno, is_churn, slot)"""


def as_of_sql(query: str, date_column: str, cutoff_date: str) -> str:
    """Filter a query to rows dated on or before `cutoff_date`."""
    return f"SELECT * FROM ({query}) WHERE {date_column} <= DATE '{cutoff_date}'"


def _nonzero_slots_sql(features_query: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT msno, unnest([{", ".join(_SLOT_ENTRIES)}])::INT AS slot, is_churn,
               unnest([{", ".join(f"{value}::DOUBLE" for value in _SLOT_ENTRIES.values())}]) AS value
        FROM ({features_query}))
    WHERE slot IS NOT NULL AND value != 0"""


def _one_hot_sql(category_expr: str, width: int) -> str:
    return f"[(i IS NOT DISTINCT FROM {category_expr})::INT::DOUBLE FOR i IN generate_series(1, {width})]"


def _uniform_hash_sql(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || msno)[1:8])::BIGINT / 4294967296"


FEATURE_TABLE = feature_table(
    "FROM churn_labels", "FROM members", TYPED_TRANSACTIONS, "FROM user_logs"
)

EXTENDED_FEATURE_TABLE = f"""
    SELECT features.*, renewal_std, suspension_std, early_renewal_std, length_days, expiry_month, mean_lapse_days,
           {", ".join(f"{measure}_mean, {measure}_std, {measure}_trend" for measure in MEASURES)}
    FROM ({FEATURE_TABLE}) features
    JOIN ({subscriptions_sql.INTERVAL_DEVIATIONS}) USING (msno)
    JOIN ({subscriptions_sql.CURRENT_SUBSCRIPTION}) USING (msno)
    JOIN ({subscriptions_sql.LAPSE_LENGTHS}) USING (msno)
    LEFT JOIN ({listening_sql.LOOKBACK_STATS}) USING (msno)
    LEFT JOIN ({listening_sql.LOOKBACK_TRENDS}) USING (msno)"""

POINT_IN_TIME_TABLE = feature_table(
    derived_labels(TYPED_TRANSACTIONS, "2016-12-31"),
    "FROM members",
    as_of_sql(TYPED_TRANSACTIONS, "transaction_date", "2016-12-31"),
    as_of_sql(TYPED_LOGS, "log_date", "2016-12-31"),
)

MONTHLY_SNAPSHOTS = " UNION ALL ".join(
    f"""SELECT DATE '{snapshot_date}' AS snapshot_date, msno, {_INTERVAL_SELECT_LIST},
               coalesce(total_secs, 0) AS total_secs, coalesce(log_count, 0) AS log_count
        FROM ({interval_features(as_of_sql(TYPED_TRANSACTIONS, "transaction_date", snapshot_date))})
        LEFT JOIN ({listening_totals(as_of_sql(TYPED_LOGS, "log_date", snapshot_date))}) USING (msno)"""
    for snapshot_date in (
        "2016-09-30",
        "2016-10-31",
        "2016-11-30",
        "2016-12-31",
        "2017-01-31",
        "2017-02-28",
    )
)

ENCODED_PROFILES = f"""
    SELECT msno, {_one_hot_sql("city", 22)} AS city_onehot, coalesce(bd, 0) AS age, channel_index,
           {_one_hot_sql("channel_index + 1", 8)} AS channel_onehot
    FROM (SELECT *, {_CHANNEL_INDEX} AS channel_index FROM members)"""

ENCODED_TRANSACTIONS = f"""
    SELECT msno, {_one_hot_sql("payment_method_id", 42)} AS method_onehot,
           coalesce(payment_plan_days, 0) AS payment_plan_days, coalesce(plan_list_price, 0) AS plan_list_price,
           coalesce(is_auto_renew, 0) AS is_auto_renew, coalesce(is_cancel, 0) AS is_cancel,
           {_one_hot_sql("month(transaction_date)", 12)} AS month_onehot
    FROM ({subscriptions_sql.LATEST_TRANSACTION})"""

NONZERO_SLOTS = _nonzero_slots_sql(FEATURE_TABLE)

ALL_SLOTS = all_slots_sql(FEATURE_TABLE)

KEPT_MEMBERS = f"SELECT msno, is_churn, is_churn = 1 OR {_uniform_hash_sql('rebalance')} < 0.07 AS kept FROM ({FEATURE_TABLE})"

MEMBER_SPLITS = f"""
    SELECT msno, is_churn,
           CASE WHEN NOT kept THEN 'unused' WHEN {_uniform_hash_sql("split")} < 0.7 THEN 'train' ELSE 'test' END AS split
    FROM ({KEPT_MEMBERS})"""

CLASS_BALANCE = f"""
    WITH splits AS MATERIALIZED ({MEMBER_SPLITS}),
    stages AS (
        SELECT 'joined' AS stage, is_churn FROM splits
        UNION ALL SELECT 'sampled', is_churn FROM splits WHERE split != 'unused'
        UNION ALL SELECT split, is_churn FROM splits)
    SELECT stage, count(is_churn) AS member_count,
           count(*) FILTER (is_churn = 1) AS churned, count(*) FILTER (is_churn = 0) AS retained
    FROM (SELECT unnest(['joined', 'sampled', 'train', 'test']) AS stage) LEFT JOIN stages USING (stage)
    GROUP BY stage"""

STANDARDIZED_SLOTS = f"""
    SELECT msno, slot,
           CASE WHEN min(value) OVER same_slot = max(value) OVER same_slot THEN 0
                ELSE (value - avg(value) OVER same_slot) / stddev_samp(value) OVER same_slot END AS scaled
    FROM ({ALL_SLOTS})
    WINDOW same_slot AS (PARTITION BY slot)"""

SLOT_SUMMARY_BY_LABEL = f"""
    SELECT is_churn AS label, slot + 1 AS feature_index, count(*) AS example_count,
           count(*) FILTER (value != 0) AS nonzero_count, sum(value) AS value_sum
    FROM ({ALL_SLOTS})
    GROUP BY is_churn, slot"""
