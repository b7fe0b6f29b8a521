"""End-to-end tests for jobs that turn inputs or stored features into saved models, scores and priority lists."""

import math
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from lapsewatch.models import classifiers, linear, newton
from lapsewatch.models.experiments import sign_test
from lapsewatch.models.sample import Sample
from lapsewatch.operators.features import EXTENDED_SLOTS, FEATURE_COLUMNS
from lapsewatch.operators.slots import SLOT_COUNT, get_slot_indices
from lapsewatch.plans import (
    deliveries,
    deliveries_sql,
    features_sql,
    listening_sql,
    training,
)
from lapsewatch.sources.schemas import FEEDS
from lapsewatch.sources.store import Store
from tests.model_support import (
    load_examples,
    write_minimal_tables,
    query_to_pandas,
    hinge_lower_bound,
    run_jobs,
    standardize,
)
from tests.support import (
    assert_same_rows,
    make_log_row,
    make_transaction_row,
    write_tables,
)

JOBS = [
    deliveries.rescore_after_delivery,
    training.extended_training_run,
    training.libsvm_training_run,
    training.retention_priority_list,
    training.model_disagreement,
]
REFERENCE_JOBS = [
    training.decision_tree_churn,
    training.linear_svm_margins,
    training.logistic_coefficients,
    training.score_current_members,
]


@pytest.fixture(scope="module")
def output(spark) -> Store:
    return Store(spark)


@pytest.fixture(scope="module")
def results(spark, small, output) -> dict:
    return run_jobs(spark, small, JOBS + REFERENCE_JOBS, output)


def index_by_member(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index("msno", verify_integrity=True).sort_index()


def test_svm_converges_on_table_and_libsvm_inputs(results, small):
    slots, members = load_examples(small)
    sample = slots[members.split != "unused"]
    is_train = (members.split == "train").to_numpy()
    scaled = standardize(slots, sample.mean(axis=0), sample.std(axis=0, ddof=1))
    margins = index_by_member(results[training.linear_svm_margins]).margin
    weights = np.linalg.lstsq(scaled, margins, rcond=None)[0]
    signed = (scaled * (2 * members.is_churn.to_numpy() - 1)[:, None])[is_train]
    objective = np.maximum(1 - signed @ weights, 0).mean() + 0.005 * weights @ weights
    assert objective <= 1.02 * hinge_lower_bound(
        signed, np.full(len(signed), 1 / len(signed)), sweeps=1_000
    )

    libsvm_df = results[training.libsvm_training_run]
    np.testing.assert_allclose(
        np.sort(libsvm_df.margin),
        np.sort(margins[members.split != "unused"]),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        np.stack(libsvm_df.features).sum(axis=0), sample.sum(axis=0)
    )


def test_tree_aggregation_gives_same_fit_as_direct_aggregation(spark, monkeypatch):
    df = spark.range(200, numPartitions=3)
    sample = Sample.of_examples(
        df.selectExpr(
            "int(id % 3 = 0) AS is_churn", "array(id % 6 / 1, id / 1) AS slots"
        )
    )
    baseline_model = linear.fit_logistic_regression(sample)
    monkeypatch.setattr(newton, "_MERGED_AT_ONCE", 2)
    np.testing.assert_allclose(
        linear.fit_logistic_regression(sample).coefficients, baseline_model.coefficients
    )


def test_random_forest_is_independent_of_parallelism(spark):
    feature_exprs = (
        f"int(pmod(xxhash64(id, '{name}'), 12)) AS {name}" for name in FEATURE_COLUMNS
    )
    df = spark.range(41_000).selectExpr(
        "string(id) AS msno", "'train' AS split", *feature_exprs
    )
    df = df.selectExpr("*", "int(bd + pmod(hash(msno), 5) > 8) AS is_churn")

    def fit_and_describe_forest(num_cores: int) -> str:
        with mock.patch.object(
            type(spark.sparkContext), "defaultParallelism", num_cores
        ):
            model = classifiers.fit_random_forest(
                Sample.of(df.repartition(num_cores)), trees=2
            )
        return model.pipeline.stages[-2].toDebugString.split("\n", 1)[1]

    assert fit_and_describe_forest(2) == fit_and_describe_forest(4)


def test_extended_tree_uses_documented_features_and_reproduces_scores_after_reload(
    spark, results, small, output
):
    (slots, members), result = load_examples(small), index_by_member(
        results[training.extended_training_run]
    )
    assert result.split.isna().equals(result.is_churn.isna()) and len(result) > len(
        members
    )
    completion_df = query_to_pandas(small, listening_sql.LOOKBACK_SHARES)
    expected_df = query_to_pandas(small, features_sql.EXTENDED_FEATURE_TABLE).merge(
        completion_df, "left"
    )
    extended_slots = (
        index_by_member(expected_df)[list(EXTENDED_SLOTS)].fillna(0).to_numpy(float)
    )
    np.testing.assert_allclose(
        np.stack(result.features[members.index]),
        np.hstack([slots, extended_slots]),
        atol=1e-6,
    )
    churn_rates = (
        result[result.split == "train"].groupby("churn_probability").is_churn.mean()
    )
    np.testing.assert_allclose(churn_rates.index, churn_rates)

    unlabelled = {
        name: f"{small}/{name}.parquet"
        for name in ("members", "member_transactions", "user_logs")
    }
    model_path = f"{output.path}/extended_training_run/extended_tree"
    rescored_df = (
        training.extended_training_run(spark, unlabelled, model_path=model_path)
        .toArrow()
        .to_pandas()
    )
    assert index_by_member(rescored_df).churn_probability.equals(
        result.churn_probability
    )


def test_feature_gain_detects_signal_only_in_recent_listening(spark, tmp_path):
    labels = [(f"m{i}", int(i % 12 == 0)) for i in range(1_200)]
    dates = ("20170201", "20170220")
    source = write_tables(
        tmp_path,
        churn_labels=labels,
        members=[(msno, 1, 30, None, 9) for msno, _ in labels],
        member_transactions=[
            make_transaction_row(msno, "20170201", "20170303") for msno, _ in labels
        ],
        user_logs=[
            make_log_row(msno, dates[i], 100.0 * (i != is_churn))
            for msno, is_churn in labels
            for i in (0, 1)
        ],
    )
    groups = {
        row.feature_group: row
        for row in training.extended_feature_gain(spark, source).collect()
    }
    assert groups["with_subscription_details"].gain == 0
    assert (
        groups["with_recent_listening"].accuracy == 1
        and groups["with_recent_listening"].gain > 0.3
    )


def test_priority_list_ranks_by_expected_loss_and_reports_top_contributing_feature(
    results, small
):
    slots, members = load_examples(small)
    ranked = results[training.retention_priority_list].sort_values(
        ["expected_loss", "msno"], ascending=[False, True]
    )
    current_scores = results[training.score_current_members]
    assert_same_rows(
        *(df[["msno", "expire_date"]].values for df in (ranked, current_scores))
    )
    assert list(ranked.priority) == list(range(1, len(ranked) + 1))
    np.testing.assert_allclose(
        ranked.cumulative_loss, (ranked.churn_probability * ranked.price).cumsum()
    )

    intercept, *coefficients = (
        results[training.logistic_coefficients].sort_values("slot").coefficient
    )
    terms = (
        standardize(slots, slots.mean(axis=0), slots.std(axis=0, ddof=1)) * coefficients
    )
    contribs = pd.DataFrame(
        {
            name: terms[:, get_slot_indices(name)].sum(axis=1)
            for name in FEATURE_COLUMNS
        },
        members.index,
    )
    actual, contribs = index_by_member(ranked).align(contribs, "inner", axis=0)
    np.testing.assert_allclose(
        actual.churn_probability,
        1 / (1 + np.exp(-intercept - contribs.sum(axis=1))),
        rtol=1e-6,
    )
    np.testing.assert_allclose(actual.reason_log_odds, contribs.max(axis=1), rtol=1e-6)
    assert actual.reason.equals(contribs.idxmax(axis=1))


def test_model_disagreement_matches_contingency_table_on_test_split(results):
    tree, svm = (
        index_by_member(results[job])
        .query("split == 'test'")
        .eval("prediction == is_churn")
        for job in (training.decision_tree_churn, training.linear_svm_margins)
    )
    model_pairs = results[training.model_disagreement].set_index(["model_a", "model_b"])
    row = model_pairs.loc["decision_tree", "linear_svm"]
    assert list(row[:4]) == [
        (tree & svm).sum(),
        (tree & ~svm).sum(),
        (~tree & svm).sum(),
        (~tree & ~svm).sum(),
    ]
    assert len(model_pairs) == 3 and row.disagreement == pytest.approx(
        (tree != svm).mean()
    )


@pytest.mark.parametrize(
    ("wins", "losses"), [(0, 0), (3, 3), (0, 5), (9, 2), (1_400, 1_500)]
)
def test_sign_test_matches_exact_binomial_p_value(wins, losses):
    tail_count = sum(math.comb(wins + losses, k) for k in range(min(wins, losses) + 1))
    assert sign_test(wins, losses) == pytest.approx(
        min(2 * tail_count / 2 ** (wins + losses), 1), rel=1e-9
    )


def test_rescoring_compares_refreshed_features_with_training_features(results, small):
    result = index_by_member(results[deliveries.rescore_after_delivery])
    previous_scores = index_by_member(results[training.decision_tree_churn])
    np.testing.assert_allclose(
        result.previous_probability[previous_scores.index],
        previous_scores.churn_probability,
    )
    assert (
        result.previous_probability.isna().equals(result.change == "new")
        and result.change.nunique() == 3
    )

    slots, members = load_examples(small)
    is_unchanged = np.isclose(
        np.stack(result.features[members.index]), slots, rtol=1e-12, atol=0
    ).all(axis=1)
    assert (is_unchanged == (result.change[members.index] == "unchanged")).all()
    expected = index_by_member(
        query_to_pandas(small, deliveries_sql.REFRESHED_FEATURE_TABLE)
    )
    labelled = result.dropna(subset="is_churn")
    assert (labelled.is_churn == expected.is_churn).all() and len(result) > len(
        labelled
    )
    np.testing.assert_allclose(
        np.stack(labelled.features)[:, SLOT_COUNT - 16 : -5],
        expected[list(FEATURE_COLUMNS[-11:])],
    )


def test_stored_features_reproduce_model_results(spark, results, small, empty):
    history_paths = {feed.table: f"{small}/{feed.table}.parquet" for feed in FEEDS}
    empty_delivery_paths = {
        feed.lines: f"{empty}/{feed.lines}.parquet" for feed in FEEDS
    }
    warehouse_path = Store(spark).path
    deliveries.refresh_feature_table(
        spark, history_paths | empty_delivery_paths, warehouse_path
    )
    jobs = [training.decision_tree_churn, training.score_current_members]
    for job, df in run_jobs(spark, warehouse_path, jobs, Store(spark)).items():
        pd.testing.assert_frame_equal(
            index_by_member(df), index_by_member(results[job])
        )


@pytest.mark.parametrize("retained", [0, 60], ids=["no_examples", "one_class"])
def test_jobs_handle_empty_or_single_class_input(spark, tmp_path, retained):
    results = run_jobs(
        spark, write_minimal_tables(tmp_path, [0] * retained), JOBS, Store(spark)
    )
    n_rescored, n_extended, n_libsvm, n_priorities, n_pairs = map(len, results.values())
    assert (n_rescored, n_extended, n_priorities, n_pairs) == (
        retained,
        retained,
        0,
        3,
    ) and n_libsvm <= retained
