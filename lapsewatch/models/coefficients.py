"""Fit linear models on all examples and report their coefficients."""

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.models.linear import PENALTY, fit_logistic_regression, fit_weighted_svm
from lapsewatch.models.sample import Sample
from lapsewatch.operators.sampling import RETAINED_SAMPLE_FRACTION
from lapsewatch.sources.scratch import create_small_dataframe

INTERCEPT_SLOT = -1

_SVM_SCHEMA = (
    "slot int, center double, spread double, coefficient double, objective double"
)
_LOGISTIC_SCHEMA = "slot int, coefficient double, objective double"


def svm_weights(
    sample: Sample,
    retained_weight: float = RETAINED_SAMPLE_FRACTION,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit the linear SVM using class weights instead of downsampling.

    Returns one row per feature slot with its weighted mean (`center`), standard deviation (`spread`),
    coefficient and the final objective value. The result is empty if either class is missing.
    """
    spark = sample.rows.sparkSession
    if not sample.has_both_classes:
        return create_small_dataframe(spark, [], _SVM_SCHEMA)
    mean, std = _weighted_moments(sample.train, {0: retained_weight, 1: 1.0})
    model = fit_weighted_svm(sample, mean, std, penalty, retained_weight)
    stats = zip(mean.tolist(), std.tolist(), model.coefficients.tolist(), strict=True)
    return create_small_dataframe(
        spark,
        [(slot, *values, model.objective) for slot, values in enumerate(stats)],
        _SVM_SCHEMA,
    )


def logistic_coefficients(sample: Sample, penalty: float = PENALTY) -> DataFrame:
    """Fit logistic regression to convergence on standardized features.

    Returns one row per feature slot and one for the intercept, each with its coefficient and the
    final objective value. The result is empty if either class is missing.
    """
    spark = sample.rows.sparkSession
    if not sample.has_both_classes:
        return create_small_dataframe(spark, [], _LOGISTIC_SCHEMA)
    model = fit_logistic_regression(sample, penalty)
    coefficients = [
        (INTERCEPT_SLOT, model.intercept),
        *enumerate(model.coefficients.tolist()),
    ]
    return create_small_dataframe(
        spark,
        [(slot, value, model.objective) for slot, value in coefficients],
        _LOGISTIC_SCHEMA,
    )


def _weighted_moments(
    df: DataFrame, class_weights: dict[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's weighted mean and population standard deviation, pooled from per-class statistics."""
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        F.col("features")
    )
    class_stats = (
        df.groupBy("is_churn")
        .agg(summary.alias("summary"))
        .select("is_churn", "summary.*")
        .collect()
    )
    counts = np.array([row["count"] for row in class_stats])
    weights = counts * np.array([class_weights[row.is_churn] for row in class_stats])
    means, variances, min_values, max_values = (
        np.array([row[metric].toArray() for row in class_stats])
        for metric in ("mean", "variance", "min", "max")
    )
    pooled_mean = np.average(means, axis=0, weights=weights)
    within_class_variances = variances * ((counts - 1) / counts)[:, None]
    pooled_std = np.sqrt(
        np.average(
            within_class_variances + (means - pooled_mean) ** 2, axis=0, weights=weights
        )
    )
    is_constant = min_values.min(axis=0) == max_values.max(axis=0)
    return np.where(is_constant, min_values[0], pooled_mean), np.where(
        is_constant, 0.0, pooled_std
    )
