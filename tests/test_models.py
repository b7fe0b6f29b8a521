"""Tests for the training jobs: holdout performance and numerical checks against NumPy."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models import classifiers, experiments
from lapsewatch.models.sample import Sample
from lapsewatch.operators.sampling import with_split
from lapsewatch.operators.slots import SLOT_COUNT, SLOT_NAMES, with_slots
from lapsewatch.plans import features_sql, profiles_sql, subscriptions_sql, training
from lapsewatch.sources.libsvm import write_libsvm
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.store import Store
from tests.model_support import (
    area_under_roc,
    load_examples,
    write_minimal_tables,
    predict_from_rules,
    query_to_pandas,
    hinge_lower_bound,
    mean_recall,
    run_jobs,
    standardize,
)
from tests.support import assert_same_rows, assert_same_table, run_sql

PROBABILITY_JOBS = {
    "decision_tree": training.decision_tree_churn,
    "random_forest": training.random_forest_churn,
    "boosted_trees": training.boosted_trees_churn,
    "logistic_regression": training.logistic_regression_churn,
    "component_tree": training.pca_decision_tree,
}
DETERMINISTIC_JOBS = [
    *PROBABILITY_JOBS.values(),
    training.linear_svm_margins,
    training.decision_tree_rules,
    training.forest_feature_importance,
    training.svm_weights,
    training.logistic_coefficients,
    training.extended_feature_gain,
]
QUALITY_JOBS = [
    training.churn_training_run,
    training.tune_models,
    training.compare_models,
    training.feature_ablation,
    training.random_forest_rules,
    training.score_current_members,
    training.out_of_time_backtest,
    training.churn_calibration,
]


@pytest.fixture(scope="module")
def output(spark) -> Store:
    return Store(spark)


@pytest.fixture(scope="module")
def on_small(spark, small, output) -> dict:
    return run_jobs(spark, small, DETERMINISTIC_JOBS, output)


@pytest.fixture(scope="module")
def on_medium(spark, medium, output) -> dict:
    return run_jobs(spark, medium, QUALITY_JOBS, output)


@pytest.fixture(scope="module")
def examples(small):
    return load_examples(small)


@pytest.mark.parametrize("name", PROBABILITY_JOBS)
def test_scores_all_members_and_reports_error_rates(on_small, examples, output, name):
    job, (_, members) = PROBABILITY_JOBS[name], examples
    result = on_small[job].set_index("msno").sort_index()
    assert list(result.columns) == [
        "is_churn",
        "split",
        "churn_probability",
        "prediction",
    ]
    pd.testing.assert_frame_equal(result[["is_churn", "split"]], members)
    non_ties = result[result.churn_probability != 0.5]
    assert result.churn_probability.between(0, 1).all()
    assert (non_ties.prediction == (non_ties.churn_probability > 0.5)).all()

    error_rates = (
        (result.prediction != result.is_churn)
        .groupby(result.split)
        .mean()
        .drop("unused")
    )
    assert error_rates["train"] <= 0.25
    reported = (
        output.table(f"{job.__name__}/{name}_errors")
        .read()
        .select("split", "error")
        .collect()
    )
    assert_same_rows(reported, error_rates.items())


@pytest.mark.parametrize(
    "job", [training.decision_tree_churn, training.pca_decision_tree]
)
def test_tree_probability_equals_leaf_training_churn_rate(on_small, job):
    result = on_small[job]
    churn_rates = (
        result[result.split == "train"].groupby("churn_probability").is_churn.mean()
    )
    assert len(churn_rates) == result.churn_probability.nunique() <= 32
    np.testing.assert_allclose(churn_rates.index, churn_rates)


def test_tree_rules_reproduce_model_predictions(on_small, examples, output):
    features, members = examples
    rules = on_small[training.decision_tree_rules]
    predictions = (
        on_small[training.decision_tree_churn].set_index("msno").sort_index().prediction
    )
    assert (
        predict_from_rules(rules, features, members.is_churn.to_numpy()) == predictions
    ).all()
    rules_dir = (
        output.table("decision_tree_rules/decision_tree_rules")
        .newest_folder()
        .removeprefix("file:")
    )
    rules_text = "".join(file.read_text() for file in Path(rules_dir).glob("part-*"))
    assert all(
        f"if {SLOT_NAMES[int(feature_index)]} " in rules_text
        for feature_index in rules.slot.dropna()
    )
    assert rules_text.count("predict ") == rules.prediction.count()


def test_svm_margins_are_linear_in_standardized_features(on_small, examples, output):
    features, members = examples
    result = on_small[training.linear_svm_margins].set_index("msno").sort_index()
    sample = features[members.split != "unused"]
    scaled = standardize(features, sample.mean(axis=0), sample.std(axis=0, ddof=1))
    weights = np.linalg.lstsq(scaled, result.margin, rcond=None)[0]
    np.testing.assert_allclose(scaled @ weights, result.margin, atol=1e-8)
    assert (result.prediction == (result.margin >= 0)).all()
    assert (result.prediction == result.is_churn)[
        result.split == "train"
    ].mean() >= 0.75

    test_pdf = result[result.split == "test"]
    report = (
        output.table("linear_svm_margins/linear_svm_errors")
        .read()
        .where("split = 'test'")
        .first()
    )
    assert report.auc == pytest.approx(
        area_under_roc(test_pdf.is_churn, test_pdf.margin)
    )
    assert report.error == pytest.approx(
        (test_pdf.prediction != test_pdf.is_churn).mean()
    )


def test_svm_objective_is_close_to_lower_bound(on_small, examples):
    (features, members), result = examples, on_small[training.svm_weights].sort_values(
        "slot"
    )
    signed_labels = 2 * members.is_churn.to_numpy() - 1
    sample_weights = np.where(members.is_churn == 1, 1, 0.07)
    sample_weights = sample_weights / sample_weights.sum()
    mean = sample_weights @ features
    std = np.where(
        np.ptp(features, axis=0) > 0,
        np.sqrt(sample_weights @ (features - mean) ** 2),
        0,
    )
    np.testing.assert_allclose(result[["center", "spread"]].T, [mean, std], atol=1e-12)
    signed_features = standardize(features, mean, std) * signed_labels[:, None]
    coefs = result.coefficient.to_numpy()
    objective = (
        sample_weights @ np.maximum(1 - signed_features @ coefs, 0)
        + 0.005 * coefs @ coefs
    )
    np.testing.assert_allclose(result.objective, objective)
    assert not coefs[std == 0].any()
    assert objective <= 1.02 * hinge_lower_bound(
        signed_features, sample_weights, sweeps=150
    )


def test_logistic_coefficients_match_newtons_method(on_small, examples):
    (X, members), result = examples, on_small[
        training.logistic_coefficients
    ].sort_values("slot")
    design = np.column_stack(
        [np.ones(len(X)), standardize(X, X.mean(axis=0), X.std(axis=0, ddof=1))]
    )
    labels = members.is_churn.to_numpy()
    ridge = np.diag([0] + [0.01] * SLOT_COUNT)
    coefs = np.zeros(SLOT_COUNT + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (probs * (1 - probs)) @ design / len(design) + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - labels) / len(design) + ridge @ coefs
        )
    min_objective = (
        np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).mean()
        + coefs @ ridge @ coefs / 2
    )
    assert list(result.slot) == list(range(-1, SLOT_COUNT))
    np.testing.assert_allclose(result.coefficient, coefs, atol=5e-4)
    np.testing.assert_allclose(result.objective, min_objective, rtol=1e-8)
    assert not result.coefficient.to_numpy()[1:][np.ptp(X, axis=0) == 0].any()


def test_importance_covers_all_features_and_ranks_predictive_ones_first(
    on_small, examples
):
    features, members = examples
    result = on_small[training.forest_feature_importance].sort_values("place")
    assert (
        sorted(result.slot) == list(range(SLOT_COUNT))
        and result.importance.is_monotonic_decreasing
    )
    assert result.importance.sum() == pytest.approx(1)
    assert (
        (result.importance > 0) == (result.split_count > 0)
    ).all() and result.tree_count.max() <= 10
    auc_gains = [
        abs(area_under_roc(members.is_churn, pd.Series(col, members.index)) - 0.5)
        for col in features.T
    ]
    assert set(result.slot[:3]) <= set(np.argsort(auc_gains)[-15:])


def test_extended_feature_gain_is_relative_to_baseline_tree(on_small):
    result = on_small[training.extended_feature_gain].sort_values("slot_count")
    test_pdf = on_small[training.decision_tree_churn].query("split == 'test'")
    assert list(result.slot_count) == [105, 111, 132]
    np.testing.assert_allclose(
        result.accuracy - result.gain, (test_pdf.prediction == test_pdf.is_churn).mean()
    )


def test_training_run_meets_quality_thresholds_and_writes_all_outputs(
    on_medium, medium, output
):
    result = (
        on_medium[training.churn_training_run]
        .set_index(["model", "split"])
        .sort_index()
    )
    tree_keys = [
        (model, split)
        for model in ("decision_tree", "random_forest")
        for split in ("test", "train")
    ]
    assert list(result.index) == sorted([*tree_keys, ("linear_svm", "test")])
    assert (
        (result.error <= 0.2).all()
        and result.auc.count() == 1
        and result.auc["linear_svm", "test"] >= 0.85
    )

    store = Store(output.spark, f"{output.path}/churn_training_run")
    sizes = {row.stage: row for row in store.table("split_sizes").read().collect()}
    for (_, split), row in result.iterrows():
        assert (row.tp + row.fn, row.fp + row.tn) == (
            sizes[split].churned,
            sizes[split].retained,
        )
    assert sizes["train"].churned + sizes["test"].churned == sizes["joined"].churned
    assert_same_table(
        store.table("data_profile").read(), run_sql(medium, profiles_sql.DATA_PROFILE)
    )
    assert_same_table(
        store.table("category_domains").read(),
        run_sql(medium, profiles_sql.CATEGORY_DOMAINS),
    )
    assert [
        store.table(name).read().count()
        for name in ("feature_preview", "svm_score_preview")
    ] == [5, 10]
    assert (
        store.table("decision_tree_rules").exists()
        and store.table("random_forest_rules").exists()
    )


def test_all_classifiers_meet_quality_thresholds_on_same_split(on_medium):
    result = on_medium[training.compare_models]
    assert sorted(result.model) == sorted(experiments.default_fitters(0))
    assert (result.tp + result.fn).nunique() == (result.fp + result.tn).nunique() == 1
    assert (result.accuracy >= 0.8).all() and (result.auc >= 0.85).all()
    assert list(result.place) == [
        1 + (result.accuracy > accuracy).sum() for accuracy in result.accuracy
    ]


def test_ablation_gain_is_relative_to_smallest_feature_group(on_medium):
    result = on_medium[training.feature_ablation].sort_values("slot_count")
    assert list(result.feature_group) == [
        "profile_payment",
        "with_intervals",
        "with_usage",
    ]
    assert list(result.slot_count) == [89, 98, 105] and (result.accuracy >= 0.75).all()
    np.testing.assert_allclose(result.gain, result.accuracy - result.accuracy.iloc[0])


def test_tuning_evaluates_only_best_candidate_per_model_on_test_set(on_medium):
    result = on_medium[training.tune_models].sort_values(["model", "candidate"])
    assert list(result.setting) == [3, 5, 8, 0.0005, 0.005, 0.05, 10, 20, 40]
    assert sorted(result.index[result.chosen]) == sorted(
        result.groupby("model").validation_accuracy.idxmax()
    )
    assert (result.test_accuracy.notna() == result.chosen).all()
    assert (
        result[result.chosen][["validation_accuracy", "test_accuracy"]] >= 0.75
    ).all(axis=None)


def test_forest_rules_majority_vote_meets_recall_threshold(on_medium, medium):
    features, members = load_examples(medium)
    labels = members.is_churn.to_numpy()
    trees = on_medium[training.random_forest_rules].groupby("tree_no")
    votes = np.array(
        [predict_from_rules(rules, features, labels) for _, rules in trees]
    )
    assert list(trees.groups) == list(range(10)) and len(np.unique(votes, axis=0)) == 10
    assert mean_recall(labels, (votes.sum(axis=0) >= 5).astype(int)) > 0.8


def test_current_members_are_scored_whether_labelled_or_not(on_medium, medium):
    sql = f"""
        SELECT msno, membership_expire_date, is_churn FROM ({subscriptions_sql.LATEST_TRANSACTION})
        SEMI JOIN members USING (msno) SEMI JOIN user_logs USING (msno) LEFT JOIN churn_labels USING (msno)
        WHERE membership_expire_date >= DATE '2017-02-28'"""
    result = on_medium[training.score_current_members].merge(
        query_to_pandas(medium, sql), how="outer", validate="1:1"
    )
    assert (
        result.expire_date == result.membership_expire_date
    ).all() and result.is_churn.isna().any()
    assert (
        result.churn_probability.nunique() <= 32
        and mean_recall(result.is_churn, result.prediction) >= 0.75
    )


def test_out_of_time_backtest_beats_random_baseline(on_medium, medium, output):
    result = on_medium[training.out_of_time_backtest]
    expected = query_to_pandas(medium, features_sql.POINT_IN_TIME_TABLE)
    assert_same_rows(
        result[["msno", "is_churn"]].values, expected[["msno", "is_churn"]].values
    )
    report = output.table("out_of_time_backtest/backtest_metrics").read().first()
    assert report.auc == pytest.approx(
        area_under_roc(result.is_churn, result.churn_probability)
    )
    assert report.auc >= 0.56 and report.churn_rate == pytest.approx(
        result.is_churn.mean()
    )


def test_calibrated_probabilities_sum_to_observed_churn_count(on_medium):
    bins = on_medium[training.churn_calibration].sort_values(
        "min_probability", ascending=False
    )
    assert (bins.predicted_rate * bins.member_count).sum() == pytest.approx(
        bins.churned.sum(), rel=0.15
    )
    assert bins.churned.sum() / bins.member_count.sum() < 0.1
    np.testing.assert_allclose(
        bins.churners_reached, bins.churned.cumsum() / bins.churned.sum()
    )
    assert (bins.churners_reached >= bins.members_reached).all()


def test_pca_tree_meets_accuracy_threshold_on_test_set(spark, medium):
    features_df = materialize(
        with_split(spark.createDataFrame(run_sql(medium, features_sql.FEATURE_TABLE)))
    )
    sample = Sample.of(features_df)
    scored_df = classifiers.fit_component_tree(sample).score(
        sample.rows.where("split = 'test'")
    )
    assert scored_df.selectExpr("avg(int(prediction = is_churn))").first()[0] >= 0.75


@pytest.mark.parametrize(
    "retained_share", [0.03, 0.5], ids=["mostly_churners", "mostly_retained"]
)
def test_fit_is_independent_of_holdout_labels_and_partitioning(
    spark, small, retained_share
):
    df = spark.createDataFrame(run_sql(small, features_sql.FEATURE_TABLE))
    df = materialize(with_split(df, retained_share=retained_share))
    flipped_df = df.selectExpr(
        *(name for name in df.columns if name != "is_churn"),
        "if(split = 'train', is_churn, 1 - is_churn) is_churn",
    )

    def fit_predict(training_df) -> pd.DataFrame:
        model = classifiers.fit_random_forest(Sample.of(training_df))
        assert model.labels == ([1, 0] if retained_share < 0.07 else [0, 1])
        return model.score_members(df, "is_churn").orderBy("msno").toArrow().to_pandas()

    base, actual = run_concurrently(
        spark,
        [partial(fit_predict, df), partial(fit_predict, flipped_df.repartition(5))],
    )
    pd.testing.assert_frame_equal(base, actual)
    assert area_under_roc(base.is_churn, base.churn_probability) > 0.8
    assert (base.prediction == (base.churn_probability > 0.5)).all()


def test_logistic_regression_trains_on_libsvm_files(spark, small, output):
    features_df = spark.createDataFrame(run_sql(small, features_sql.FEATURE_TABLE))
    training_df = with_slots(features_df).selectExpr(
        "int(city <=> 1) AS is_churn", "slots"
    )
    files = write_libsvm(training_df, output.table("lives_in_city_1"))
    result = training.logistic_regression_churn(
        spark, small, libsvm_examples=files
    ).join(features_df, "msno")
    assert result.selectExpr("avg(int(prediction = int(city <=> 1)))").first()[0] > 0.99


@pytest.mark.parametrize("retained", [0, 60], ids=["no_examples", "one_class"])
def test_model_jobs_handle_empty_or_single_class_input(spark, tmp_path, retained):
    source = write_minimal_tables(tmp_path, [0] * retained)
    expected_counts = {
        training.compare_models: 5,
        training.tune_models: 9,
        training.score_current_members: retained,
        training.random_forest_rules: 10,
        training.svm_weights: 0,
        training.logistic_coefficients: 0,
    }
    results = run_jobs(spark, source, list(expected_counts), Store(spark))
    assert {job: len(result) for job, result in results.items()} == expected_counts
    assert (results[training.random_forest_rules].member_count == retained).all()


def test_trees_fit_when_feature_cardinality_exceeds_training_row_count(spark, tmp_path):
    df = spark.createDataFrame(
        run_sql(write_minimal_tables(tmp_path, [0, 1] * 3), features_sql.FEATURE_TABLE)
    )
    sample = Sample.of(df.selectExpr("*", "if(bd < 2, 'train', 'test') AS split"))
    for fit in (classifiers.fit_decision_tree, classifiers.fit_component_tree):
        scored = fit(sample).score(sample.rows).collect()
        assert len(scored) == 6 and all(
            row.prediction == row.is_churn for row in scored if row.split == "train"
        )
