"""Listening aggregates per member, over the full history and relative to subscription periods.

Logs are the largest input and are heavily skewed by shared accounts. Every operator here uses
map-side aggregation or a salted join before combining them with data keyed by member alone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    filter_valid_dates,
    day_literal,
    filter_on_or_before,
    parse_date_column,
)
from lapsewatch.functions.numbers import finite_or_null
from lapsewatch.operators.skew import skew_join_by_member
from lapsewatch.operators.subscriptions import (
    current_subscription,
    aggregate_subscription_days,
)
from lapsewatch.sources.schemas import MEASURES
from lapsewatch.sources.scratch import materialize

SECONDS_PER_DAY = 86_400
DAYS_BEFORE_EXPIRY = 60


def finite_sum(column: str) -> Column:
    """Sum a column's finite values, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(column)), F.lit(0.0))


def listening_totals(
    logs: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("msno",)
) -> DataFrame:
    """Compute the listening features `total_secs` and `log_count`, plus any `extra_aggs`, per group."""
    return logs.groupBy(*by).agg(
        finite_sum("total_secs").alias("total_secs"),
        F.count("*").alias("log_count"),
        *extra_aggs,
    )


def compute_member_activity(logs: DataFrame) -> DataFrame:
    """Compute each member's listening totals and `last_log_date`. Also supports streaming DataFrames."""
    return listening_totals(
        parse_date_column(logs, "log_date"), F.max("log_date").alias("last_log_date")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial listening totals into one row per member."""
    return totals.groupBy("msno").agg(
        F.sum("total_secs").alias("total_secs"), F.sum("log_count").alias("log_count")
    )


def compute_totals_by_cutoff(logs: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute listening totals per member and `cutoff`, assigning each log to the first cutoff on or after its date."""
    first_cutoff = F.coalesce(
        *(
            F.when(F.col("log_date") <= day, day)
            for day in map(day_literal, sorted(cutoffs))
        )
    )
    logs_with_cutoff = filter_on_or_before(logs, "log_date", max(cutoffs)).withColumn(
        "cutoff", first_cutoff
    )
    return listening_totals(logs_with_cutoff, by=("msno", "cutoff"))


def compute_totals_as_of(totals: DataFrame, as_of: date) -> DataFrame:
    """Compute each member's cumulative listening totals as of one of the `compute_totals_by_cutoff` cutoffs."""
    return merge_totals(filter_on_or_before(totals, "cutoff", as_of))


def compute_measure_sums(logs: DataFrame) -> DataFrame:
    """Sum each measure's finite values and count the log rows per member."""
    sums = [finite_sum(name).alias(f"{name}_sum") for name in MEASURES]
    return logs.groupBy("msno").agg(*sums, F.count("*").alias("log_count"))


def compute_measure_means(logs: DataFrame) -> DataFrame:
    """Compute the mean of each measure's finite values per member."""
    return logs.groupBy("msno").agg(
        *(F.avg(finite_or_null(name)).alias(f"{name}_mean") for name in MEASURES)
    )


def sum_valid_seconds(logs: DataFrame) -> DataFrame:
    """Sum whole listening `seconds` per member, excluding durations that are negative or longer than a day."""
    return (
        logs.filter(f"total_secs >= 0 AND total_secs <= {SECONDS_PER_DAY}")
        .groupBy("msno")
        .agg(F.sum(F.floor("total_secs")).alias("seconds"))
    )


def compute_usage_by_period(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate usage per subscription period, split into covered (up to expiry) and uncovered.

    Works as an as-of join: transaction days and daily log totals are unioned into one timeline per
    member, and the latest period is forward-filled, so each log matches at most one period.
    """
    periods = aggregate_subscription_days(transactions).selectExpr(
        "msno", "transaction_date AS day", "expire_date"
    )
    timeline = periods.unionByName(
        _compute_daily_totals(logs).withColumnRenamed("log_date", "day"),
        allowMissingColumns=True,
    )
    running_window = "OVER (PARTITION BY msno ORDER BY day, log_count NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    # A period with a null expiry still supersedes the previous one, but covers no days.
    last_covered_day = (
        "if(log_count IS NULL, coalesce(expire_date, date_sub(day, 1)), NULL)"
    )
    return (
        timeline.selectExpr(
            "msno",
            f"max(if(log_count IS NULL, day, NULL)) {running_window} AS period_start",
            "expire_date",
            f"day <= last({last_covered_day}, true) {running_window} AS covered",
            "log_count",
            "total_secs",
        )
        .filter("period_start IS NOT NULL")
        .groupBy("msno", "period_start")
        .agg(
            F.max("expire_date").alias("expire_date"),
            F.expr("coalesce(sum(if(covered, log_count, 0)), 0) AS covered_rows"),
            F.expr("coalesce(sum(if(covered, 0, log_count)), 0) AS uncovered_rows"),
            F.expr("coalesce(sum(if(covered, total_secs, 0)), 0) AS covered_secs"),
            F.expr("coalesce(sum(if(covered, 0, total_secs)), 0) AS uncovered_secs"),
        )
    )


def compute_usage_before_expiry(
    labels: DataFrame,
    transactions: DataFrame,
    logs: DataFrame,
    lookback_days: int = DAYS_BEFORE_EXPIRY,
) -> DataFrame:
    """Aggregate the usage of churned and retained members for each day leading up to subscription expiry."""
    expiries = labels.filter("is_churn IN (0, 1)").join(
        current_subscription(transactions), "msno"
    )
    expiries = materialize(expiries.select("msno", "is_churn", "expire_date").dropna())
    logs_before_expiry = (
        skew_join_by_member(filter_valid_dates(logs, "log_date"), expiries)
        .withColumn("days_before", F.datediff("expire_date", "log_date"))
        .filter(f"days_before >= 0 AND days_before < {lookback_days}")
    )
    return (
        listening_totals(logs_before_expiry, by=("is_churn", "days_before", "msno"))
        .groupBy("is_churn", "days_before")
        .agg(
            F.sum("log_count").alias("log_rows"),
            F.count("*").alias("listeners"),
            F.sum("total_secs").alias("total_secs"),
        )
        .withColumn("secs_per_listener", F.expr("total_secs / listeners"))
    )


def _compute_daily_totals(logs: DataFrame) -> DataFrame:
    return listening_totals(
        filter_valid_dates(logs, "log_date"), by=("msno", "log_date")
    )
