"""Jobs that profile and validate the input tables before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import InvalidInputError
from lapsewatch.operators import profiling, sketches
from lapsewatch.operators.sketches import HEAVY_HITTER_THRESHOLD
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.store import Store

# A null or invalid value in these columns produces an all-zero one-hot vector or drops a transaction.
STRICT_COLUMNS = ("city", "payment_method_id", "transaction_date")


def data_profile_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Profile the inputs: row counts, age validity, gender counts, mean ages and category cardinalities.

    Writes `data_profile`.
    """
    report_df = profiling.build_profile_report(*Inputs(spark, source).histories)
    return Store(spark, output_dir).report("data_profile", report_df)


def category_domains(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct cities, registration channels and payment methods, with exact counts."""
    inputs = Inputs(spark, source)
    return profiling.category_domains(inputs.members, inputs.transactions)


def validate_feature_inputs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the null and invalid values in each input column that would distort the features.

    Writes `input_validation`. If `strict` is set, then raises `InvalidInputError` when any city,
    payment method or transaction date is null or invalid.
    """
    validation_df = profiling.validate_inputs(*Inputs(spark, source).histories)
    report_df = Store(spark, output_dir).report("input_validation", validation_df)
    if strict:
        failures = report_df.filter(
            f"column_name IN {STRICT_COLUMNS} AND null_rows + invalid_rows > 0"
        ).collect()
        if failures:
            raise InvalidInputError(
                "; ".join(
                    f"{row.table_name}.{row.column_name}: {row.null_rows} null, {row.invalid_rows} invalid"
                    for row in sorted(failures)
                )
            )
    return report_df


def join_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many labelled members of each class are dropped by each feature table join."""
    return profiling.compute_join_attrition(*Inputs(spark, source).histories)


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of members, member-days and category codes without shuffling the values."""
    return sketches.estimate_distinct_counts(*Inputs(spark, source).histories)


def approx_usage_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the listening measures to show their distribution and outlier thresholds."""
    return sketches.estimate_usage_quantiles(Inputs(spark, source).logs)


def approx_active_listeners(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and trailing 60-day active listener counts for each date."""
    return sketches.estimate_active_listeners(Inputs(spark, source).logs)


def approx_heavy_listeners(
    spark: SparkSession, source: Source, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters: likely shared accounts with a disproportionate fraction of the log rows."""
    return sketches.find_heavy_listeners(Inputs(spark, source).logs, share)
