"""DuckDB SQL equivalents of the listening jobs."""

from lapsewatch.plans.subscriptions_sql import (
    LATEST_TRANSACTION,
    TRANSACTION_DAYS,
    parse_date_sql,
)
from lapsewatch.sources.schemas import MEASURES, PLAY_COUNTS

_COUNT_COLUMNS = (*PLAY_COUNTS, "num_unique")


def finite_sum_sql(column: str, condition: str = "true") -> str:
    """Build an expression that sums a column's finite values in rows matching `condition`, defaulting to 0."""
    return f"coalesce(sum({column}) FILTER (isfinite({column}) AND {condition}), 0)"


def _format_per_measure(template: str) -> str:
    return ", ".join(template.format(name=measure) for measure in MEASURES)


TYPED_LOGS = (
    f"SELECT * REPLACE ({parse_date_sql('log_date')} AS log_date) FROM user_logs"
)

USAGE_TOTALS = f"""
    SELECT msno, {_format_per_measure(finite_sum_sql("{name}") + " AS {name}_sum")}, count(*) AS log_count
    FROM user_logs
    GROUP BY msno"""

USAGE_MEANS = f"""
    SELECT msno, {_format_per_measure("avg({name}) FILTER (isfinite({name})) AS {name}_mean")}
    FROM user_logs
    GROUP BY msno"""

LOOKBACK_ROWS = f"""
    SELECT msno, log_date, (max(log_date) OVER (PARTITION BY msno) - log_date)::INT AS days_back,
           {_format_per_measure("{name}")}
    FROM ({TYPED_LOGS})
    QUALIFY days_back < 60"""

LOOKBACK_STATS = f"""
    SELECT msno, count(*) AS window_rows,
           {_format_per_measure("avg({name}) AS {name}_mean, stddev_pop({name}) AS {name}_std")}
    FROM (SELECT msno, {_format_per_measure("if(isfinite({name}), {name}, NULL) AS {name}")} FROM ({LOOKBACK_ROWS}))
    GROUP BY msno"""

_SHARE_STATS = ", ".join(
    f"avg({column} / plays) AS share_{column[4:]}_mean, stddev_pop({column} / plays) AS share_{column[4:]}_std"
    for column in _COUNT_COLUMNS
)
LOOKBACK_SHARES = f"""
    SELECT msno, count(*) AS used_rows, {_SHARE_STATS}
    FROM (SELECT *, {" + ".join(PLAY_COUNTS)} AS plays FROM ({LOOKBACK_ROWS}))
    WHERE plays > 0 AND {" AND ".join(f"isfinite({column}) AND {column} >= 0" for column in _COUNT_COLUMNS)}
    GROUP BY msno"""

_TREND_TEMPLATE = """
    CASE WHEN count(DISTINCT days_back) FILTER (isfinite({name})) > 1
         THEN regr_slope({name}, -days_back) FILTER (isfinite({name})) ELSE 0 END AS {name}_trend"""
LOOKBACK_TRENDS = f"SELECT msno, {_format_per_measure(_TREND_TEMPLATE)} FROM ({LOOKBACK_ROWS}) GROUP BY msno"

USAGE_BY_PERIOD = f"""
    WITH periods AS (SELECT msno, transaction_date AS period_start, expire_date FROM ({TRANSACTION_DAYS})),
    credited AS (
        SELECT p.msno, p.period_start, l.total_secs, coalesce(l.log_date <= p.expire_date, false) AS covered
        FROM (SELECT * FROM ({TYPED_LOGS}) WHERE log_date IS NOT NULL) l
        ASOF JOIN periods p ON p.msno = l.msno AND l.log_date >= p.period_start)
    SELECT msno, period_start, expire_date,
           count(*) FILTER (covered) AS covered_rows, count(*) FILTER (NOT covered) AS uncovered_rows,
           {finite_sum_sql("total_secs", "covered")} AS covered_secs,
           {finite_sum_sql("total_secs", "NOT covered")} AS uncovered_secs
    FROM periods LEFT JOIN credited USING (msno, period_start)
    GROUP BY msno, period_start, expire_date"""

USAGE_BEFORE_EXPIRY = f"""
    SELECT is_churn, (membership_expire_date - log_date)::INT AS days_before, count(*) AS log_rows,
           count(DISTINCT msno) AS listeners, {finite_sum_sql("total_secs")} AS total_secs,
           {finite_sum_sql("total_secs")} / count(DISTINCT msno) AS secs_per_listener
    FROM churn_labels JOIN ({LATEST_TRANSACTION}) USING (msno) JOIN ({TYPED_LOGS}) USING (msno)
    WHERE is_churn IN (0, 1) AND days_before BETWEEN 0 AND 59
    GROUP BY is_churn, days_before"""
