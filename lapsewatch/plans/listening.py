"""Jobs that compute usage metrics from the listening logs."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import lookback, usage
from lapsewatch.operators.lookback import LOOKBACK_DAYS
from lapsewatch.operators.usage import DAYS_BEFORE_EXPIRY
from lapsewatch.sources.inputs import Inputs, Source


def usage_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each member's seven listening measures over all time, and count the log rows."""
    return usage.compute_measure_sums(Inputs(spark, source).logs)


def usage_means(spark: SparkSession, source: Source) -> DataFrame:
    """Average each member's seven listening measures over all time."""
    return usage.compute_measure_means(Inputs(spark, source).logs)


def usage_lookback_rows(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter the logs to a lookback window ending on each member's latest log date."""
    return lookback.filter_to_lookback_window(Inputs(spark, source).logs, days)


def usage_lookback_stats(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the mean and standard deviation of each measure over each member's lookback window."""
    return lookback.compute_lookback_stats(Inputs(spark, source).logs, days)


def usage_share_stats(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize the share of plays in each song completion bucket over each member's lookback window."""
    return lookback.compute_lookback_shares(Inputs(spark, source).logs, days)


def usage_trends(
    spark: SparkSession, source: Source, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the regression slope of each measure over each member's lookback window, in units per day."""
    return lookback.compute_lookback_trends(Inputs(spark, source).logs, days)


def usage_by_subscription_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage by the subscription period in effect on the log date, reporting post-expiry usage separately."""
    inputs = Inputs(spark, source)
    return usage.compute_usage_by_period(inputs.transactions, inputs.logs)


def usage_before_expiry(
    spark: SparkSession, source: Source, days: int = DAYS_BEFORE_EXPIRY
) -> DataFrame:
    """Compare the daily usage of churned and retained members in the days leading up to expiry."""
    inputs = Inputs(spark, source)
    return usage.compute_usage_before_expiry(
        inputs.labels, inputs.transactions, inputs.logs, days
    )
