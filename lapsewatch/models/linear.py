"""Linear SVM and logistic regression on standardized features."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.models.classifiers import Classifier, constant_model
from lapsewatch.models.newton import LinearProblem
from lapsewatch.models.sample import Sample
from lapsewatch.models.scaling import fit_scaler

# L2 regularization strength: both models add PENALTY times the sum of squared weights to the mean loss.
PENALTY = 0.005


@dataclass(frozen=True)
class LinearModel(Classifier):
    """A fitted linear classifier and its final objective value.

    The coefficients apply to features standardized by `center` (mean) and `spread` (standard deviation).
    """

    center: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    objective: float
    # Set only for logistic regression. The SVM has no intercept and uses its raw margin as the score.
    intercept: float | None = None

    def terms(self, slots: Column) -> Column:
        """Return each slot's contribution to the margin: its coefficient times its standardized value."""
        centered = F.zip_with(
            slots, _array_literal(self.center), lambda value, mean: value - mean
        )
        weights = _array_literal(self.coefficients * _safe_reciprocal(self.spread))
        return F.zip_with(centered, weights, lambda value, weight: value * weight)

    def score(self, df: DataFrame) -> DataFrame:
        margin = F.aggregate(
            self.terms(vector_to_array("features")),
            F.lit(0.0),
            lambda acc, term: acc + term,
        )
        if self.intercept is None:
            score, churn_condition = margin, "score >= 0"
        else:
            score = 1 / (1 + F.exp(-margin - self.intercept))
            churn_condition = "score > 0.5"
        scored_df = df.withColumn("score", score).drop("features")
        return scored_df.withColumn("prediction", F.expr(f"int({churn_condition})"))


def fit_linear_svm(sample: Sample, penalty: float = PENALTY) -> Classifier:
    """Fit a linear SVM without an intercept on features standardized over the whole sample.

    A non-negative margin predicts churn.
    """
    if not sample.has_both_classes:
        return constant_model(score=0, prediction=1)
    return fit_weighted_svm(sample, *_moments(sample), penalty, retained_weight=1.0)


def fit_weighted_svm(
    sample: Sample,
    mean: np.ndarray,
    std: np.ndarray,
    penalty: float,
    retained_weight: float,
) -> LinearModel:
    """Fit the SVM with the given standardization, weighting the retained class by `retained_weight`."""
    return LinearModel(
        mean,
        std,
        *_build_problem(sample, mean, std, penalty, retained_weight).solve_svm(),
    )


def fit_logistic_regression(sample: Sample, penalty: float = PENALTY) -> Classifier:
    """Fit logistic regression on features standardized over the whole sample."""
    if not sample.has_both_classes:
        return constant_model(
            score=int(sample.churned > 0), prediction=int(sample.churned > 0)
        )
    mean, std = _moments(sample)
    weights, objective = _build_problem(
        sample, mean, std, penalty, retained_weight=1.0
    ).solve_logistic()
    return LinearModel(mean, std, weights[:-1], objective, intercept=float(weights[-1]))


def _build_problem(
    sample: Sample,
    mean: np.ndarray,
    std: np.ndarray,
    penalty: float,
    retained_weight: float,
) -> LinearProblem:
    train_df = sample.train.select(
        "is_churn", vector_to_array("features").alias("slots")
    )
    return LinearProblem(
        train_df,
        sample.partitions,
        mean,
        _safe_reciprocal(std),
        penalty,
        retained_weight,
    )


def _moments(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    scaler = fit_scaler(sample.rows)
    return scaler.mean.toArray(), scaler.std.toArray()


def _safe_reciprocal(std: np.ndarray) -> np.ndarray:
    return np.divide(1, std, out=np.zeros_like(std), where=std > 0)


def _array_literal(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")
