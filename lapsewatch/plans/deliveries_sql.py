"""DuckDB reference queries for the delivery jobs, written as full recomputations."""

from lapsewatch.plans.features_sql import feature_table
from lapsewatch.plans.ingest_sql import (
    ACCEPTED_LABELS,
    ACCEPTED_LOGS,
    ACCEPTED_MEMBERS,
    ACCEPTED_TRANSACTIONS,
)
from lapsewatch.plans.listening_sql import finite_sum_sql
from lapsewatch.plans.subscriptions_sql import TYPED_TRANSACTIONS, interval_features


def _upsert_sql(table: str, incoming_sql: str) -> str:
    return f"""
    WITH winners AS (
        SELECT * EXCLUDE (file_name, line_no)
        FROM ({incoming_sql})
        QUALIFY row_number() OVER (PARTITION BY msno ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT * FROM winners
    UNION ALL SELECT * FROM {table} ANTI JOIN winners USING (msno)"""


MERGED_MEMBERS = f"""
    SELECT merged.*,
           CASE WHEN earlier.msno IS NULL THEN 'inserted'
                WHEN merged.city IS DISTINCT FROM earlier.city OR merged.bd IS DISTINCT FROM earlier.bd
                  OR merged.gender IS DISTINCT FROM earlier.gender
                  OR merged.register_via IS DISTINCT FROM earlier.register_via THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM ({_upsert_sql("members", ACCEPTED_MEMBERS)}) merged
    LEFT JOIN members earlier ON earlier.msno = merged.msno"""

MERGED_TRANSACTIONS = f"""
    SELECT *, false AS is_new FROM ({TYPED_TRANSACTIONS})
    UNION ALL
    SELECT *, true
    FROM (SELECT * EXCLUDE (file_name, line_no) FROM ({ACCEPTED_TRANSACTIONS}) EXCEPT {TYPED_TRANSACTIONS})"""

_ALL_LOGS = f"""
    SELECT msno, total_secs, false AS is_delivered FROM user_logs
    UNION ALL SELECT msno, total_secs, true FROM ({ACCEPTED_LOGS})"""

MERGED_USAGE_TOTALS = f"""
    SELECT msno, {finite_sum_sql("total_secs")} AS total_secs, count(*) AS log_count,
           count(*) FILTER (is_delivered) AS added_rows
    FROM ({_ALL_LOGS})
    GROUP BY msno"""

REFRESHED_INTERVAL_FEATURES = f"""
    WITH merged AS MATERIALIZED ({MERGED_TRANSACTIONS})
    SELECT *, msno IN (SELECT msno FROM merged WHERE is_new AND transaction_date IS NOT NULL) AS refreshed
    FROM ({interval_features("FROM merged")})"""

REFRESHED_FEATURE_TABLE = feature_table(
    _upsert_sql("churn_labels", ACCEPTED_LABELS),
    MERGED_MEMBERS,
    MERGED_TRANSACTIONS,
    _ALL_LOGS,
)
