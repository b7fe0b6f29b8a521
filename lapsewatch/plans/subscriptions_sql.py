"""DuckDB reference queries for the transaction jobs, written for clarity rather than scale."""

from lapsewatch.sources.schemas import INTERVAL_COLUMNS, INTERVAL_TYPES


def parse_date_sql(expr: str) -> str:
    """Return a SQL expression that parses a yyyyMMdd string to a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr}[1:4] != '0000'
               THEN try_cast(concat_ws('-', {expr}[1:4], {expr}[5:6], {expr}[7:8]) AS DATE) END"""


TYPED_TRANSACTIONS = f"""
    SELECT * REPLACE ({parse_date_sql("transaction_date")} AS transaction_date,
                      {parse_date_sql("membership_expire_date")} AS membership_expire_date)
    FROM member_transactions"""


def numbered_history_sql(transactions_sql: str) -> str:
    """Return SQL that numbers each member's dated transactions newest first and flags renewals and suspensions."""
    return f"""
    SELECT *,
           row_number() OVER (PARTITION BY msno ORDER BY
               transaction_date DESC, membership_expire_date DESC NULLS LAST, is_cancel DESC NULLS LAST,
               is_auto_renew DESC NULLS LAST, payment_method_id DESC NULLS LAST,
               payment_plan_days DESC NULLS LAST, plan_list_price DESC NULLS LAST) AS seq_no,
           coalesce(is_auto_renew = 1 AND is_cancel = 0, false) AS is_renewal,
           coalesce(is_auto_renew = 0 OR is_cancel = 1, false) AS is_suspension
    FROM ({transactions_sql})
    WHERE transaction_date IS NOT NULL"""


def _with_gap_ctes(transactions_sql: str, query: str) -> str:
    """Prefix a query with the `history` CTE and one gap CTE named after each interval type."""
    event_gap_ctes = ", ".join(f"""{kind} AS (
            SELECT msno, row_number() OVER chain - 1 AS gap_no, lag(transaction_date) OVER chain AS anchor_date,
                   transaction_date AS event_date, (anchor_date - event_date)::INT AS gap_days
            FROM history
            WHERE seq_no = 1 OR is_{kind}
            WINDOW chain AS (PARTITION BY msno ORDER BY seq_no)
            QUALIFY gap_no > 0)""" for kind in ("renewal", "suspension"))
    return f"""
    WITH RECURSIVE history AS MATERIALIZED ({numbered_history_sql(transactions_sql)}),
    {event_gap_ctes},
    visits AS MATERIALIZED (
        SELECT msno, row_number() OVER (PARTITION BY msno ORDER BY seq_no) AS visit,
               transaction_date AS day, membership_expire_date AS expiry
        FROM history
        WHERE seq_no = 1 OR is_renewal),
    anchors AS (
        SELECT msno, visit, day AS anchor FROM visits WHERE visit = 1
        UNION ALL
        SELECT v.msno, v.visit, CASE WHEN v.expiry > a.anchor THEN v.day ELSE a.anchor END
        FROM anchors a JOIN visits v ON v.msno = a.msno AND v.visit = a.visit + 1),
    early_renewal AS (
        SELECT v.msno, row_number() OVER (PARTITION BY v.msno ORDER BY v.visit) AS gap_no,
               a.anchor AS anchor_date, v.day AS event_date, (v.expiry - a.anchor)::INT AS gap_days
        FROM anchors a JOIN visits v ON v.msno = a.msno AND v.visit = a.visit + 1
        WHERE v.expiry > a.anchor)
    {query}"""


def gap_statistics_sql(transactions_sql: str) -> str:
    """Return SQL that joins each member's latest transaction to the gap statistics of all three interval types."""
    stat_exprs = {
        "count": "count(*)",
        "last": "arg_min(gap_days, gap_no)::DOUBLE",
        "mean": "avg(gap_days)",
        "sqrt_mean": "sqrt(avg(gap_days))",
        "std": "stddev_pop(gap_days)",
    }
    aggregates = ", ".join(f'{expr} AS "{name}"' for name, expr in stat_exprs.items())
    columns = ", ".join(
        f'coalesce({kind}."{name}", 0) AS {kind}_{name}'
        for kind in INTERVAL_TYPES
        for name in stat_exprs
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT msno, {aggregates} FROM {kind} GROUP BY msno) {kind} USING (msno)"
        for kind in INTERVAL_TYPES
    )
    return _with_gap_ctes(
        transactions_sql,
        f"SELECT history.*, {columns} FROM history {joins} WHERE seq_no = 1",
    )


def interval_features(transactions_sql: str) -> str:
    """Return SQL that computes the nine interval features from typed transactions."""
    return f"SELECT msno, {', '.join(INTERVAL_COLUMNS)} FROM ({gap_statistics_sql(transactions_sql)})"


def derived_labels(transactions_sql: str, as_of: str) -> str:
    """Return SQL that derives churn labels for members active on `as_of`."""
    return f"""
    WITH rows AS ({transactions_sql}),
    subscribed AS (
        SELECT msno, max(membership_expire_date) AS expire_date
        FROM rows
        WHERE transaction_date <= DATE '{as_of}'
        GROUP BY msno, transaction_date
        QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY msno))
    SELECT msno, expire_date, (NOT EXISTS (
               SELECT 1 FROM rows r
               WHERE r.msno = s.msno AND r.is_cancel = 0
                 AND r.transaction_date > DATE '{as_of}' AND r.transaction_date <= s.expire_date + 30
           ))::INT AS is_churn
    FROM subscribed s
    WHERE expire_date > DATE '{as_of}' AND expire_date + 30 <= (SELECT max(transaction_date) FROM rows)"""


INTERVAL_FEATURES = interval_features(TYPED_TRANSACTIONS)

MEMBER_HISTORY = f"""
    SELECT msno, seq_no, transaction_date, membership_expire_date, is_auto_renew, is_cancel,
           is_renewal, is_suspension
    FROM ({numbered_history_sql(TYPED_TRANSACTIONS)})"""

LATEST_TRANSACTION = f"""
    SELECT msno, payment_method_id, payment_plan_days, plan_list_price, is_auto_renew,
           transaction_date, membership_expire_date, is_cancel
    FROM ({numbered_history_sql(TYPED_TRANSACTIONS)})
    WHERE seq_no = 1"""

RENEWAL_GAPS = _with_gap_ctes(TYPED_TRANSACTIONS, "SELECT * FROM renewal")
SUSPENSION_GAPS = _with_gap_ctes(TYPED_TRANSACTIONS, "SELECT * FROM suspension")
EARLY_RENEWAL_DAYS = _with_gap_ctes(TYPED_TRANSACTIONS, "SELECT * FROM early_renewal")

INTERVAL_DEVIATIONS = f"""
    SELECT msno, {", ".join(f"{kind}_count, {kind}_mean, {kind}_std" for kind in INTERVAL_TYPES)}
    FROM ({gap_statistics_sql(TYPED_TRANSACTIONS)})"""

LAPSE_LENGTHS = f"""
    WITH pairs AS (
        SELECT msno, seq_no,
               lag(transaction_date) OVER (PARTITION BY msno ORDER BY seq_no) - membership_expire_date AS days
        FROM ({MEMBER_HISTORY}))
    SELECT msno,
           count(*) FILTER (days > 0) AS lapse_count,
           coalesce(sum(days) FILTER (days > 0), 0)::BIGINT AS total_lapse_days,
           coalesce(avg(days) FILTER (days > 0), 0) AS mean_lapse_days,
           coalesce(arg_min(days, seq_no) FILTER (days > 0), 0)::INT AS last_lapse_days
    FROM pairs
    GROUP BY msno"""

TRANSACTION_DAYS = f"""
    SELECT msno, transaction_date, max(membership_expire_date) AS expire_date
    FROM ({TYPED_TRANSACTIONS})
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL"""

CURRENT_SUBSCRIPTION = f"""
    SELECT msno, transaction_date AS start_date, expire_date,
           (expire_date - transaction_date)::INT AS length_days, month(expire_date)::INT AS expiry_month
    FROM ({TRANSACTION_DAYS})
    QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY msno)"""

DERIVED_LABELS = derived_labels(TYPED_TRANSACTIONS, "2016-12-31")

SUBSCRIPTION_SPELLS = f"""
    WITH days AS (
        SELECT *, lag(expire_date) OVER (PARTITION BY msno ORDER BY transaction_date) AS previous_expiry
        FROM ({TRANSACTION_DAYS})
        WHERE expire_date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (previous_expiry IS NULL OR transaction_date > previous_expiry + 30)
                      OVER (PARTITION BY msno ORDER BY transaction_date)::INT AS spell_no
        FROM days)
    SELECT msno, spell_no, min(transaction_date) AS start_date,
           arg_max(expire_date, transaction_date) AS end_date, count(*) AS transaction_days
    FROM numbered
    GROUP BY ALL"""

SPELL_SURVIVAL = f"""
    WITH spells AS (
        SELECT *, (SELECT max(transaction_date) FROM ({TRANSACTION_DAYS}) WHERE expire_date IS NOT NULL) AS horizon
        FROM ({SUBSCRIPTION_SPELLS})),
    lengths AS (
        SELECT spell_no > 1 AS is_comeback, greatest(least(end_date, horizon - 30) - start_date, 0)::INT AS days,
               count(*) FILTER (end_date + 30 <= horizon) AS ended,
               count(*) FILTER (end_date + 30 > horizon) AS censored
        FROM spells
        GROUP BY ALL),
    exposed AS (
        SELECT *, (SELECT sum(ended + censored) FROM lengths longer
                   WHERE longer.is_comeback = lengths.is_comeback AND longer.days >= lengths.days)::BIGINT AS at_risk
        FROM lengths)
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY is_comeback ORDER BY days) AS survival
    FROM exposed"""

MONTHLY_CHURN_RATES = f"""
    WITH days AS ({TRANSACTION_DAYS}),
    candidates AS (SELECT *, date_trunc('month', expire_date)::DATE AS month_start FROM days),
    expiring AS (
        SELECT month_start, NOT EXISTS (
                   SELECT 1 FROM ({TYPED_TRANSACTIONS}) t
                   WHERE t.msno = c.msno AND t.is_cancel = 0
                     AND t.transaction_date BETWEEN c.month_start AND c.expire_date + 30) AS has_churned
        FROM candidates c
        WHERE expire_date + 30 <= (SELECT max(transaction_date) FROM days)
          AND transaction_date = (
              SELECT max(d.transaction_date) FROM days d
              WHERE d.msno = c.msno AND d.transaction_date < c.month_start))
    SELECT month_start, count(*) AS expiring, count(*) FILTER (has_churned) AS churned,
           avg(has_churned::INT) AS churn_rate
    FROM expiring
    GROUP BY month_start"""

COHORT_RETENTION = f"""
    WITH days AS ({TRANSACTION_DAYS}),
    cohorts AS (
        SELECT msno, date_trunc('month', min(transaction_date))::DATE AS cohort_month,
               (SELECT max(transaction_date) FROM days) AS horizon
        FROM days
        GROUP BY msno),
    months AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, horizon)))::INT AS months_since
        FROM cohorts),
    month_ends AS (
        SELECT *, last_day(cohort_month + to_months(months_since)) AS month_end
        FROM months
        WHERE month_end <= horizon)
    SELECT cohort_month, months_since, count(*) AS cohort_size,
           count(*) FILTER (expire_date >= month_end) AS active_count, active_count / cohort_size AS retention
    FROM month_ends m ASOF JOIN days d ON d.msno = m.msno AND m.month_end >= d.transaction_date
    GROUP BY cohort_month, months_since"""

WIN_BACK_RATES = f"""
    WITH days AS (SELECT *, expire_date + 30 AS churn_date FROM ({TRANSACTION_DAYS}) WHERE expire_date IS NOT NULL),
    followed AS (
        SELECT churn_date, (SELECT min(later.transaction_date) FROM days later
                            WHERE later.msno = days.msno AND later.transaction_date > days.transaction_date) AS back
        FROM days)
    SELECT date_trunc('month', churn_date)::DATE AS churn_month, count(*) AS churned, count(back) AS returned,
           returned / churned AS return_rate, avg(back - churn_date) AS mean_days_away
    FROM followed
    WHERE churn_date <= (SELECT max(transaction_date) FROM days) AND (back IS NULL OR back > churn_date)
    GROUP BY churn_month"""
