"""DuckDB reference SQL for the churn event stream's output after all input has been processed."""

from lapsewatch.plans.subscriptions_sql import TRANSACTION_DAYS

CHURN_EVENTS = f"""
    SELECT msno, transaction_date, expire_date, expire_date + 30 AS churn_date,
           lead(transaction_date) OVER (PARTITION BY msno ORDER BY transaction_date) AS returned_on
    FROM ({TRANSACTION_DAYS})
    WHERE expire_date IS NOT NULL
    QUALIFY churn_date <= max(transaction_date) OVER () AND coalesce(returned_on > churn_date, true)"""
