"""Exact binary classification metrics, with churn as the positive class.

Ranking by score avoids a single-partition sort. Rows are first aggregated by score; the distinct
scores are then range-partitioned (`block` is the partition ID), ranked within each partition, and
offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.frames import aggregate_rows
from lapsewatch.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
CALIBRATION_BANDS = 20

# Rule-based baselines that a model has to beat. Each predicts churn from the latest transaction's flags.
FLAG_RULES = {
    "cancelled": "is_cancel <=> 1",
    "manual": "is_auto_renew <=> 0",
    "either": "is_cancel <=> 1 OR is_auto_renew <=> 0",
}


def confusion_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, error and churn rate per group of (is_churn, prediction) rows."""
    return _with_rates(scored_df.groupBy(*keys).agg(*_confusion_count_columns()))


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `confusion_metrics` columns and the `auc` of `score` in a single pass over the data."""
    counts_df = scored_df.groupBy(*keys, "score").agg(
        *_class_counts(), *_confusion_count_columns()
    )
    return _with_rates(_aggregate_with_auc(counts_df, keys).drop("churned", "retained"))


def roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the area under the ROC curve per group of (is_churn, score) rows, counting ties as one half.

    The AUC is null if either class is missing.
    """
    return _aggregate_with_auc(
        scored_df.groupBy(*keys, "score").agg(*_class_counts()), keys
    ).select(*keys, "auc")


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Return one ROC point per distinct `score`, predicting churn for scores at or below that threshold."""
    counts_df = scored_df.groupBy("score").agg(*_class_counts())
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned_df = materialize(_with_range_blocks(counts_df, ["score"]))
    # At most one row per shuffle partition, so the offsets can be summed in one task and broadcast.
    offsets_df = (
        partitioned_df.groupBy("block")
        .agg(F.sum("churned").alias("churned"), F.sum("retained").alias("retained"))
        .selectExpr(
            "block",
            "sum(churned) OVER (ORDER BY block) - churned AS churned_before",
            "sum(retained) OVER (ORDER BY block) - retained AS retained_before",
            "sum(churned) OVER () AS all_churned",
            "sum(retained) OVER () AS all_retained",
        )
    )
    window = (
        Window.partitionBy("block")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {"tp": F.sum("churned").over(window), "fp": F.sum("retained").over(window)}
        )
        .join(F.broadcast(offsets_df), "block")
        .withColumns(
            {"tp": F.expr("tp + churned_before"), "fp": F.expr("fp + retained_before")}
        )
        .selectExpr(
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, all_churned) AS tpr",
            "try_divide(fp, all_retained) AS fpr",
            "(fp + all_churned - tp) / (all_churned + all_retained) AS error",
        )
    )


def flag_rule_errors(members_df: DataFrame) -> DataFrame:
    """Compute confusion metrics for each baseline rule from `is_churn` and the latest transaction's flags."""
    rules = [
        {"rule_name": f"'{name}'", **_confusion_count_sql(condition)}
        for name, condition in FLAG_RULES.items()
    ]
    return _with_rates(aggregate_rows(members_df, rules))


def calibration(scored_df: DataFrame, num_bins: int = CALIBRATION_BANDS) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width bins of the probability `score`.

    `members_reached` and `churners_reached` are the cumulative fractions of members and churners in
    the bin or a higher-risk one: the cost and the recall of a campaign with that cutoff.
    """
    risk_window = "OVER (ORDER BY band DESC)"
    return (
        scored_df.groupBy(
            F.expr(f"least(floor(score * {num_bins}), {num_bins - 1}) AS band")
        )
        .agg(
            F.count("*").alias("member_count"),
            F.sum("is_churn").alias("churned"),
            F.avg("score").alias("mean"),
        )
        .selectExpr(
            f"band / {num_bins} AS min_probability",
            "member_count",
            "churned",
            "mean AS predicted_rate",
            "churned / member_count AS observed_rate",
            f"sum(member_count) {risk_window} / sum(member_count) OVER () AS members_reached",
            f"try_divide(sum(churned) {risk_window}, sum(churned) OVER ()) AS churners_reached",
        )
    )


def _aggregate_with_auc(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up per-score counts into per-group counts and add `auc`.

    `wins` sums to the Mann-Whitney U statistic: each churner contributes 1 per retained member with
    a lower score and 0.5 per tie.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*keys, "score")
    ]

    def count_retained_below(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*keys, *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (F.sum("retained").over(window) - F.col("retained")).cast("double")

    partition_totals_df = (
        _with_range_blocks(counts_df, [*keys, "score"])
        .withColumn(
            "wins",
            F.col("churned")
            * (count_retained_below("score", "block") + F.expr("retained / 2")),
        )
        .groupBy(*keys, "block")
        .agg(*sum_exprs, F.sum("wins").alias("wins"))
    )
    return (
        partition_totals_df.withColumn(
            "wins", F.col("wins") + F.col("churned") * count_retained_below("block")
        )
        .groupBy(*keys)
        .agg(
            *sum_exprs,
            F.expr(
                "try_divide(sum(wins), double(sum(churned)) * sum(retained)) AS auc"
            ),
        )
    )


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(is_churn = 1) AS churned"),
        F.expr("count_if(is_churn = 0) AS retained"),
    ]


def _confusion_count_sql(churn_condition: str) -> dict[str, str]:
    return {
        "tp": f"count_if(is_churn = 1 AND ({churn_condition}))",
        "fp": f"count_if(is_churn = 0 AND ({churn_condition}))",
        "tn": f"count_if(is_churn = 0 AND NOT ({churn_condition}))",
        "fn": f"count_if(is_churn = 1 AND NOT ({churn_condition}))",
    }


def _confusion_count_columns() -> list[Column]:
    return [
        F.expr(f"{count_sql} AS {name}")
        for name, count_sql in _confusion_count_sql("prediction = 1").items()
    ]


def _with_rates(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(fp + fn, tp + fp + tn + fn) AS error",
        "try_divide(tp + fn, tp + fp + tn + fn) AS churn_rate",
    )


def _with_range_blocks(distinct_df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition by `sort_cols` and add the partition ID as `block`.

    Block IDs increase with the sort order, and there is at most one per shuffle partition.
    """
    return distinct_df.repartitionByRange(*sort_cols).withColumn(
        "block", F.spark_partition_id()
    )
