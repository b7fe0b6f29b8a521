"""DuckDB SQL equivalents of the exact profiling jobs."""

from lapsewatch.plans.subscriptions_sql import LATEST_TRANSACTION, parse_date_sql
from lapsewatch.sources.schemas import MEASURES

DATA_PROFILE = """
    SELECT 'label_rows' AS metric, count(*)::DOUBLE AS value FROM churn_labels
    UNION ALL SELECT 'member_rows', count(*) FROM members
    UNION ALL SELECT 'transaction_rows', count(*) FROM member_transactions
    UNION ALL SELECT 'log_rows', count(*) FROM user_logs
    UNION ALL SELECT 'valid_age', count(*) FROM members WHERE bd BETWEEN 3 AND 120
    UNION ALL SELECT 'invalid_age', count(*) FROM members WHERE bd IS NULL OR bd < 3 OR bd > 120
    UNION ALL SELECT 'male', count(*) FROM members WHERE gender = 'male'
    UNION ALL SELECT 'female', count(*) FROM members WHERE gender = 'female'
    UNION ALL SELECT 'unknown_gender', count(*) FROM members
        WHERE gender IS NULL OR gender NOT IN ('male', 'female')
    UNION ALL SELECT 'male_mean_age', avg(bd) FROM members WHERE gender = 'male' AND bd BETWEEN 3 AND 120
    UNION ALL SELECT 'female_mean_age', avg(bd) FROM members WHERE gender = 'female' AND bd BETWEEN 3 AND 120
    UNION ALL SELECT 'distinct_cities', count(DISTINCT city) FROM members
    UNION ALL SELECT 'distinct_channels', count(DISTINCT register_via) FROM members
    UNION ALL SELECT 'distinct_payment_methods', count(DISTINCT payment_method_id) FROM member_transactions"""

CATEGORY_DOMAINS = """
    SELECT column_name, code, count(*) AS row_count, count(*) OVER (PARTITION BY column_name) AS distinct_count
    FROM (SELECT 'city' AS column_name, city AS code FROM members
          UNION ALL SELECT 'register_via', register_via FROM members
          UNION ALL SELECT 'payment_method_id', payment_method_id FROM member_transactions)
    WHERE code IS NOT NULL
    GROUP BY column_name, code"""

_IS_MEMBER = "msno IN (SELECT msno FROM members)"
_VALIDATION_RULES = {
    "members": {
        "city": "city BETWEEN 1 AND 22",
        "bd": "bd BETWEEN 3 AND 120",
        "gender": "gender IN ('male', 'female')",
        "register_via": "register_via IN (3, 4, 7, 9, 10, 13, 16)",
    },
    "churn_labels": {"msno": _IS_MEMBER, "is_churn": "is_churn IN (0, 1)"},
    "member_transactions": {
        "msno": _IS_MEMBER,
        "payment_method_id": "payment_method_id BETWEEN 1 AND 42",
        "payment_plan_days": "payment_plan_days >= 0",
        "plan_list_price": "plan_list_price >= 0",
        "is_auto_renew": "is_auto_renew IN (0, 1)",
        "is_cancel": "is_cancel IN (0, 1)",
        "transaction_date": f"{parse_date_sql('transaction_date')} IS NOT NULL",
        "membership_expire_date": f"{parse_date_sql('membership_expire_date')} IS NOT NULL",
    },
    "user_logs": {
        "msno": _IS_MEMBER,
        "log_date": f"{parse_date_sql('log_date')} IS NOT NULL",
        **{measure: f"isfinite({measure}) AND {measure} >= 0" for measure in MEASURES},
    },
}
INPUT_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL) AS null_rows,
               count(*) FILTER ({column} IS NOT NULL AND NOT is_valid) AS invalid_rows
        FROM (SELECT {column}, {rule} AS is_valid FROM {table})"""
    for table, rules in _VALIDATION_RULES.items()
    for column, rule in rules.items()
)

JOIN_ATTRITION = f"""
    WITH labelled AS (SELECT * FROM churn_labels WHERE is_churn IN (0, 1)),
    with_profile AS (SELECT * FROM labelled SEMI JOIN members USING (msno)),
    with_transactions AS (SELECT * FROM with_profile SEMI JOIN ({LATEST_TRANSACTION}) USING (msno)),
    with_logs AS (SELECT * FROM with_transactions SEMI JOIN user_logs USING (msno)),
    stages (stage_no, stage, member_count, churned) AS (
        SELECT 1, 'labelled', count(*), count(*) FILTER (is_churn = 1) FROM labelled
        UNION ALL SELECT 2, 'with_profile', count(*), count(*) FILTER (is_churn = 1) FROM with_profile
        UNION ALL SELECT 3, 'with_transactions', count(*), count(*) FILTER (is_churn = 1) FROM with_transactions
        UNION ALL SELECT 4, 'with_logs', count(*), count(*) FILTER (is_churn = 1) FROM with_logs)
    SELECT *, member_count - churned AS retained,
           coalesce(lag(member_count) OVER (ORDER BY stage_no) - member_count, 0) AS lost,
           churned / nullif(member_count, 0) AS churn_rate
    FROM stages"""

HEAVY_LISTENERS = """
    SELECT msno, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM user_logs
    GROUP BY msno
    QUALIFY row_estimate * 1000 >= total_rows"""
