"""DuckDB SQL equivalents of the churn signal jobs."""

from lapsewatch.operators.slots import SLOT_NAMES
from lapsewatch.plans.features_sql import (
    ALL_SLOTS,
    FEATURE_TABLE,
    all_slots_sql,
    feature_table,
    as_of_sql,
)
from lapsewatch.plans.listening_sql import TYPED_LOGS
from lapsewatch.plans.subscriptions_sql import (
    LATEST_TRANSACTION,
    TYPED_TRANSACTIONS,
    numbered_history_sql,
)

_SLOT_INDICES = "SELECT unnest(range(105))::INT AS slot"


def _slot_auc_sql(slots: str) -> str:
    """Build a query for per-slot ROC AUC using the rank-sum formula, assigning tied values their mean rank."""
    return f"""
    WITH ranked AS (
        SELECT slot, is_churn, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
        FROM ({slots})
        WINDOW by_value AS (PARTITION BY slot ORDER BY round(value, 6))),
    sums AS (
        SELECT slot, sum(is_churn * mean_rank) AS rank_sum, sum(is_churn) AS churned, sum(1 - is_churn) AS retained
        FROM ranked
        GROUP BY slot)
    SELECT slot, (rank_sum - churned * (churned + 1) / 2) / nullif(churned * retained, 0) AS auc
    FROM ({_SLOT_INDICES}) LEFT JOIN sums USING (slot)"""


def _subscriber_features_sql(as_of: str, label: int) -> str:
    """Build the feature table query for subscribers active on `as_of`, with a constant label."""
    transactions_query = as_of_sql(TYPED_TRANSACTIONS, "transaction_date", as_of)
    active_subscribers_query = f"""
        SELECT msno, {label} AS is_churn FROM ({numbered_history_sql(transactions_query)})
        WHERE seq_no = 1 AND membership_expire_date >= DATE '{as_of}'"""
    return feature_table(
        active_subscribers_query,
        "FROM members",
        transactions_query,
        as_of_sql(TYPED_LOGS, "log_date", as_of),
    )


CHURN_BY_SEGMENT = f"""
    WITH features AS MATERIALIZED ({FEATURE_TABLE})
    SELECT column_name, coalesce(value::VARCHAR, 'missing') AS segment, count(*) AS member_count,
           sum(is_churn)::BIGINT AS churned, avg(is_churn) AS churn_rate,
           avg(is_churn) / (SELECT nullif(avg(is_churn), 0) FROM features) AS lift
    FROM features UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        city, register_via, payment_method_id, payment_plan_days, is_auto_renew, is_cancel, transaction_month))
    GROUP BY column_name, value"""

CHURN_BY_DEMOGRAPHICS = """
    SELECT gender, age // 10 * 10 AS age_decade, count(*) AS member_count, avg(age) AS mean_age,
           count(is_churn) AS labelled, count(*) FILTER (is_churn = 1) AS churned, avg(is_churn) AS churn_rate
    FROM (SELECT msno, CASE WHEN gender IN ('male', 'female') THEN gender ELSE 'unknown' END AS gender,
                 CASE WHEN bd BETWEEN 3 AND 120 THEN bd END AS age
          FROM members)
    LEFT JOIN (SELECT * FROM churn_labels WHERE is_churn IN (0, 1)) USING (msno)
    GROUP BY gender, age_decade"""

FLAG_RULE_ERRORS = " UNION ALL ".join(
    f"""SELECT '{rule_name}' AS rule_name,
               count(*) FILTER (predicted AND churned) AS tp, count(*) FILTER (predicted AND NOT churned) AS fp,
               count(*) FILTER (NOT predicted AND NOT churned) AS tn,
               count(*) FILTER (NOT predicted AND churned) AS fn,
               avg((predicted = churned)::INT) AS accuracy, avg((predicted != churned)::INT) AS error
        FROM (SELECT coalesce({condition}, false) AS predicted, is_churn = 1 AS churned
              FROM churn_labels JOIN ({LATEST_TRANSACTION}) USING (msno)
              WHERE is_churn IN (0, 1))"""
    for rule_name, condition in {
        "cancelled": "is_cancel = 1",
        "manual": "is_auto_renew = 0",
        "either": "is_cancel = 1 OR is_auto_renew = 0",
    }.items()
)

LISTENING_ROC_CURVE = """
    WITH scores AS (
        SELECT is_churn, coalesce(sum(floor(total_secs)) FILTER (total_secs BETWEEN 0 AND 86400), 0)::BIGINT AS score
        FROM churn_labels LEFT JOIN user_logs USING (msno)
        WHERE is_churn IN (0, 1)
        GROUP BY msno, is_churn),
    points AS (
        SELECT DISTINCT score AS threshold,
               sum(is_churn) OVER (ORDER BY score)::BIGINT AS tp,
               sum(1 - is_churn) OVER (ORDER BY score)::BIGINT AS fp,
               sum(is_churn) OVER () AS churned, sum(1 - is_churn) OVER () AS retained
        FROM scores)
    SELECT threshold, tp, fp, tp / nullif(churned, 0) AS tpr, fp / nullif(retained, 0) AS fpr,
           (fp + churned - tp) / (churned + retained) AS error
    FROM points"""

SLOT_AUC = _slot_auc_sql(ALL_SLOTS)

_DRIFT_SNAPSHOTS = f"{_subscriber_features_sql('2016-12-31', 0)} UNION ALL {_subscriber_features_sql('2017-02-28', 1)}"
SLOT_DRIFT = f"""
    SELECT slot, {list(SLOT_NAMES)}[slot + 1] AS slot_name, 2 * auc - 1 AS drift
    FROM ({_slot_auc_sql(all_slots_sql(_DRIFT_SNAPSHOTS))})"""

LABEL_CORRELATION = f"""
    SELECT slot, CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT is_churn) > 1
                      THEN corr(value, is_churn) END AS correlation
    FROM ({_SLOT_INDICES}) LEFT JOIN ({ALL_SLOTS}) USING (slot)
    GROUP BY slot"""

CATEGORICAL_VALUES = f"""
    WITH counted AS (
        SELECT slot, value, count(*) AS example_count, count(*) OVER (PARTITION BY slot) AS value_count,
               (row_number() OVER (PARTITION BY slot ORDER BY value != 0, value) - 1)::INT AS category_index
        FROM ({ALL_SLOTS})
        GROUP BY slot, value)
    SELECT max_categories, slot, category_index, value, example_count
    FROM (SELECT *, unnest([10, 4]) AS max_categories FROM counted)
    WHERE value_count <= max_categories"""
