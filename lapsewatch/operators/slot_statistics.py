"""What each slot says on its own. Examples are rows of (msno, is_churn, slots)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.evaluation import roc_auc
from lapsewatch.operators.slots import SLOT_COUNT, SLOT_NAMES, explode_slots

# Floating-point sums vary slightly with summation order, so values are rounded to preserve ties between members.
COMPARISON_DECIMALS = 6


def compute_slot_auc(examples: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each slot, using its value as a churn score."""
    score = F.expr(
        f"if(value = rint(value), value, round(value, {COMPARISON_DECIMALS}))"
    )
    return _fill_missing_slots(
        roc_auc(explode_slots(examples).withColumn("score", score), ["slot"])
    )


def compute_slot_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each slot's drift between two datasets of (msno, slots), as Cliff's delta.

    Over all pairs of a baseline and a current member, `drift` is the fraction where the current value
    is greater minus the fraction where it is smaller. It is rank-based, so it needs no binning and is
    robust to outliers. It equals the ROC AUC for separating the two datasets, rescaled to [-1, 1].
    """
    combined = baseline.withColumn("is_churn", F.lit(0)).unionByName(
        current.withColumn("is_churn", F.lit(1))
    )
    return compute_slot_auc(combined).selectExpr(
        "slot", f"array{SLOT_NAMES}[slot] AS slot_name", "2 * auc - 1 AS drift"
    )


def compute_label_correlation(examples: DataFrame) -> DataFrame:
    """Compute each slot's Pearson correlation with the label, or null if either is constant."""
    has_variance = "min(value) < max(value) AND min(is_churn) < max(is_churn)"
    pearson = "try_divide(covar_pop(value, is_churn), stddev_pop(value) * stddev_pop(is_churn))"
    correlation = F.expr(
        f"if({has_variance}, least(greatest({pearson}, -1D), 1D), NULL) AS correlation"
    )
    return _fill_missing_slots(explode_slots(examples).groupBy("slot").agg(correlation))


def index_categorical_values(
    examples: DataFrame, cardinality_limits: Sequence[int]
) -> DataFrame:
    """For each cardinality limit, index the distinct values of the slots within it, with the value 0 first.

    Only the first `max(cardinality_limits) + 1` values of each slot are ranked. Spark applies that
    limit before the shuffle, so a continuous slot's values never all end up in one partition.
    """
    return (
        explode_slots(examples)
        .groupBy("slot", "value")
        .agg(F.count("*").alias("example_count"))
        .withColumn(
            "place",
            F.expr("row_number() OVER (PARTITION BY slot ORDER BY value != 0, value)"),
        )
        .filter(f"place <= {max(cardinality_limits) + 1}")
        .withColumn("value_count", F.expr("count(*) OVER (PARTITION BY slot)"))
        .withColumn("max_categories", F.explode(F.lit(list(cardinality_limits))))
        .filter("value_count <= max_categories")
        .selectExpr(
            "max_categories",
            "slot",
            "place - 1 AS category_index",
            "value",
            "example_count",
        )
    )


def _fill_missing_slots(results: DataFrame) -> DataFrame:
    """Add a row of nulls for each slot missing from `results`, which has at most one row per slot."""
    slots = results.sparkSession.range(SLOT_COUNT, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return slots.join(F.broadcast(results), "slot", "left")
