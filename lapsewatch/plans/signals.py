"""Jobs that measure how well the features predict churn, without fitting a model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.classifiers import FOREST_CATEGORIES, TREE_CATEGORIES
from lapsewatch.operators import evaluation, profiling, slot_statistics
from lapsewatch.operators.features import (
    features_as_of,
    filter_known_labels,
    filter_active_subscribers,
)
from lapsewatch.operators.history import get_latest_transactions
from lapsewatch.operators.slots import with_slots
from lapsewatch.operators.usage import sum_valid_seconds, compute_totals_by_cutoff
from lapsewatch.plans.default_days import HISTORY_END, LABEL_CUTOFF
from lapsewatch.plans.features import get_feature_table
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.scratch import materialize


def churn_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the churn rate for each value of the categorical features."""
    return profiling.compute_churn_by_segment(get_feature_table(Inputs(spark, source)))


def churn_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute member counts and churn rates by gender (not a model feature) and valid age, bucketed by decade."""
    inputs = Inputs(spark, source)
    return profiling.compute_churn_by_demographics(inputs.labels, inputs.members)


def flag_rule_error(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate churn rules that use only the cancel and auto-renew flags, as a baseline for all models."""
    inputs = Inputs(spark, source)
    labelled_df = filter_known_labels(inputs.labels).join(
        get_latest_transactions(inputs.transactions), "msno"
    )
    return evaluation.flag_rule_errors(labelled_df).drop("churn_rate")


def listening_roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC curve and error rates for predicting churn from low listening time."""
    inputs = Inputs(spark, source)
    labelled_df = filter_known_labels(inputs.labels).join(
        sum_valid_seconds(inputs.logs), "msno", "left"
    )
    return evaluation.roc_curve(
        labelled_df.selectExpr("is_churn", "coalesce(seconds, 0) AS score")
    )


def feature_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of each feature slot as a univariate churn predictor."""
    return slot_statistics.compute_slot_auc(_examples(spark, source))


def label_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between each feature slot and the churn label."""
    return slot_statistics.compute_label_correlation(_examples(spark, source))


def feature_drift(
    spark: SparkSession,
    source: Source,
    earlier: date = LABEL_CUTOFF,
    later: date = HISTORY_END,
) -> DataFrame:
    """Measure per-slot drift between active subscribers on two dates, a sign that a model needs retraining."""
    inputs = Inputs(spark, source)
    totals_df = materialize(compute_totals_by_cutoff(inputs.logs, [earlier, later]))

    def build_subscriber_features(as_of: date) -> DataFrame:
        return with_slots(
            filter_active_subscribers(
                features_as_of(inputs.members, inputs.transactions, totals_df, as_of),
                as_of,
            )
        )

    return slot_statistics.compute_slot_drift(
        build_subscriber_features(earlier), build_subscriber_features(later)
    )


def index_categorical_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Index the values of the slots that the decision tree and random forest treat as categorical."""
    return slot_statistics.index_categorical_values(
        _examples(spark, source), (TREE_CATEGORIES, FOREST_CATEGORIES)
    )


def _examples(spark: SparkSession, source: Source) -> DataFrame:
    return with_slots(get_feature_table(Inputs(spark, source)))
