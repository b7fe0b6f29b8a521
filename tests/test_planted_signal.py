"""Tests that every classifier recovers a synthetic signal injected into deliberately corrupted tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models import linear
from lapsewatch.models.sample import Sample
from lapsewatch.operators.sampling import with_split
from lapsewatch.operators.slots import SLOT_NAMES
from lapsewatch.plans import features_sql, training
from lapsewatch.sources.store import Store
from tests.messy import make_tables_with_signal
from tests.model_support import load_examples, predict_from_rules, mean_recall, run_jobs
from tests.support import make_log_row, run_sql, make_transaction_row, write_tables

SIGNAL_FEATURE_INDEX = SLOT_NAMES.index("is_cancel")
PREDICTION_JOBS = [
    training.linear_svm_margins,
    training.decision_tree_churn,
    training.random_forest_churn,
    training.boosted_trees_churn,
    training.logistic_regression_churn,
    training.score_current_members,
]
OTHER_JOBS = [
    training.tune_models,
    training.churn_training_run,
    training.compare_models,
    training.svm_weights,
    training.logistic_coefficients,
    training.feature_ablation,
    training.random_forest_rules,
    training.decision_tree_rules,
    training.forest_feature_importance,
]


@pytest.fixture(scope="module")
def results(spark, planted) -> dict:
    return run_jobs(spark, planted, OTHER_JOBS + PREDICTION_JOBS, Store(spark))


@pytest.fixture(scope="module")
def examples(planted):
    return load_examples(planted)


@pytest.mark.parametrize("job", PREDICTION_JOBS, ids=lambda job: job.__name__)
def test_scores_all_members_and_meets_holdout_recall_threshold(results, examples, job):
    _, members = examples
    predictions = results[job].set_index("msno", verify_integrity=True).prediction
    scores_unlabelled_members = len(predictions) > len(members)
    assert scores_unlabelled_members == (job is training.score_current_members)
    predictions = predictions.loc[members.index]
    holdout_mask = members.split != "train"
    assert (
        mean_recall(members.is_churn[holdout_mask], predictions[holdout_mask]) >= 0.85
    )


def test_reported_accuracy_meets_thresholds(results):
    run = results[training.churn_training_run]
    comparison = results[training.compare_models]
    tuned = results[training.tune_models].query("chosen")
    for report, accuracy in (
        (run, 1 - run.error),
        (comparison, comparison.accuracy),
        (tuned, tuned.test_accuracy),
    ):
        # The random forest samples 10% of the features per split, so some trees miss the only predictive feature.
        assert (accuracy >= np.where(report.model == "random_forest", 0.75, 0.85)).all()
    assert (results[training.feature_ablation].accuracy >= 0.85).all()


def test_model_explanations_rank_signal_feature_first(results):
    assert (
        results[training.decision_tree_rules].set_index("node_id").slot[1]
        == SIGNAL_FEATURE_INDEX
    )
    assert (
        results[training.forest_feature_importance].set_index("place").slot[1]
        == SIGNAL_FEATURE_INDEX
    )
    for job in (training.svm_weights, training.logistic_coefficients):
        assert (
            results[job].set_index("slot").coefficient.idxmax() == SIGNAL_FEATURE_INDEX
        )


def test_rules_match_node_counts_with_dirty_and_unseen_values(results, examples):
    features, members = examples
    trees = [
        rules for _, rules in results[training.random_forest_rules].groupby("tree_no")
    ]
    for rules in (results[training.decision_tree_rules], *trees):
        assert set(
            predict_from_rules(rules, features, members.is_churn.to_numpy())
        ) <= {0, 1}


@pytest.mark.parametrize("fit", [linear.fit_linear_svm, linear.fit_logistic_regression])
def test_linear_fit_tolerates_overflowed_value_in_test_set(spark, planted, fit):
    features_df = with_split(
        spark.createDataFrame(run_sql(planted, features_sql.FEATURE_TABLE))
    )
    outlier_msno = features_df.where("split = 'test'").first().msno
    total_secs = F.when(F.col("msno") == outlier_msno, 9.2e15).otherwise(
        F.col("total_secs")
    )
    sample = Sample.of(features_df.withColumn("total_secs", total_secs))
    assert (
        fit(sample)
        .score(sample.train)
        .selectExpr("avg(int(prediction = is_churn))")
        .first()[0]
        >= 0.9
    )


def test_post_cutoff_data_does_not_leak_into_backtest_probabilities(
    spark, planted, tmp_path
):
    tables = make_tables_with_signal()
    for msno, _ in tables["churn_labels"][::2]:
        tables["member_transactions"].append(
            make_transaction_row(msno, "20170101", "20180101", price=999)
        )
        tables["user_logs"].append(make_log_row(msno, "20170101", seconds=1e6))

    def make_task(source: str):
        return (
            lambda: training.out_of_time_backtest(spark, source)
            .orderBy("msno")
            .toArrow()
            .to_pandas()
        )

    baseline, perturbed = run_concurrently(
        spark, [make_task(planted), make_task(write_tables(tmp_path, **tables))]
    )
    assert (
        baseline.churn_probability.nunique() > 1
        and (baseline.is_churn != perturbed.is_churn).any()
    )
    np.testing.assert_array_equal(
        baseline.churn_probability, perturbed.churn_probability
    )
