"""Tests for feature job outputs and integration between the jobs."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from lapsewatch.errors import InvalidInputError
from lapsewatch.models.saved import load_pipeline
from lapsewatch.models.scaling import component_scores, scaled_values
from lapsewatch.operators.slots import SLOT_COUNT, SLOT_NAMES, with_vector
from lapsewatch.plans import features, features_sql, profiles, subscriptions
from lapsewatch.sources.schemas import FEEDS
from lapsewatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_log_row,
    run_sql,
    stop_while_writing,
    make_transaction_row,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def one_member(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        churn_labels=[("a", 0), ("no_profile", 1)],
        members=[("a", 1, 0, None, 9)],
        member_transactions=[
            make_transaction_row("a", "20170401", "20170501"),
            make_transaction_row("a", "20170130", "20170403"),
            make_transaction_row("a", "20161221", "20170131"),
        ],
        user_logs=[
            make_log_row("a", "20170301", 2000.5),
            make_log_row("a", "20161231", 500.0),
            make_log_row("a", "", 1.0),
        ],
    )


def test_single_member_feature_vector_matches_expected_values(spark, one_member, store):
    rows = features.churn_feature_vectors(spark, one_member, store.path).collect()
    slots = {SLOT_NAMES[row.slot]: row.value for row in rows}
    assert slots == {
        "city_1": 1,
        "register_via_9": 1,
        "payment_method_41": 1,
        "payment_plan_days": 30,
        "plan_list_price": 99,
        "is_auto_renew": 1,
        "transaction_month_4": 1,
        "renewal_last": 61,
        "renewal_mean": 50.5,
        "renewal_sqrt_mean": 50.5**0.5,
        "early_renewal_last": 2,
        "early_renewal_mean": 1.5,
        "early_renewal_sqrt_mean": 1.5**0.5,
        "total_secs": 2501.5,
        "log_count": 3,
    }
    assert store.table("examples").read().collect() == [
        ("a", 0, [slots.get(name, 0) for name in SLOT_NAMES])
    ]
    assert SLOT_COUNT == 105


def test_feature_table_accepts_interval_part_files_and_reports_its_size(
    spark, messy, store
):
    subscriptions.subscription_interval_features(spark, messy, store.path)
    features_df = features.churn_feature_table(
        spark, messy, store.path, interval_parts=f"{store.path}/interval_features"
    )
    expected = run_sql(messy, features_sql.FEATURE_TABLE)
    assert_same_table(features_df, expected)
    assert (
        store.table("feature_table_size").read().first().member_count
        == expected.num_rows
    )


def test_feature_table_accepts_derived_labels(spark, messy, store):
    derived_labels_df = subscriptions.derive_churn_labels(spark, messy, store.path)
    source = {feed.table: f"{messy}/{feed.table}.parquet" for feed in FEEDS}
    features_df = features.churn_feature_table(
        spark, source | {"churn_labels": f"{store.path}/derived_labels"}
    )
    used_labels = set(features_df.select("msno", "is_churn").collect())
    assert used_labels and used_labels <= set(
        derived_labels_df.select("msno", "is_churn").collect()
    )


def test_training_sets_exclude_future_data_and_are_stored_per_as_of_date(
    spark, one_member, store
):
    for as_of in (date(2016, 12, 31), date(2016, 12, 25), date(2016, 12, 25)):
        features.point_in_time_training_set(spark, one_member, store.path, as_of)
    year_end_df = store.table("training_sets/2016-12-31").read()
    assert year_end_df.select(
        "is_churn", "transaction_month", "renewal_last", "total_secs"
    ).collect() == [(0, 12, 0, 500)]
    assert store.table("training_sets/2016-12-25").read().isEmpty()


def test_backfill_recomputes_only_incomplete_snapshots(spark, messy, store):
    with stop_while_writing("2016-12-31"):
        features.backfill_monthly_snapshots(
            spark, messy, store.path, date(2016, 11, 1), date(2017, 1, 1)
        )
    snapshots_df = features.backfill_monthly_snapshots(spark, messy, store.path)
    assert_same_table(snapshots_df, run_sql(messy, features_sql.MONTHLY_SNAPSHOTS))
    attempts = {
        day_dir.name: len(list(day_dir.iterdir()))
        for day_dir in Path(store.path, "snapshots").iterdir()
    }
    assert attempts.pop("2016-12-31") == 2 and list(attempts.values()) == [1] * 5


def test_downsampling_writes_sampled_rows_and_class_counts(spark, small, store):
    members = features.downsample_retained(spark, small, store.path).collect()
    sampled = [(row.msno, row.is_churn) for row in members if row.kept]
    assert_same_rows(
        store.table("balanced_features").read().select("msno", "is_churn").collect(),
        sampled,
    )
    churned = sum(row.is_churn for row in members)
    assert_same_rows(
        store.table("class_balance").read().collect(),
        [
            ("before", len(members), churned, len(members) - churned),
            ("after", len(sampled), churned, len(sampled) - churned),
        ],
    )


def test_split_writes_separate_train_and_test_tables(spark, small, store):
    members = features.train_test_split(spark, small, store.path).collect()
    for split in ("train", "test"):
        written_rows = (
            store.table(f"{split}_examples")
            .read()
            .selectExpr("msno", "size(slots)")
            .collect()
        )
        assert_same_rows(
            written_rows,
            [(row.msno, SLOT_COUNT) for row in members if row.split == split],
        )
    assert_same_table(
        store.table("split_sizes").read(), run_sql(small, features_sql.CLASS_BALANCE)
    )


def test_saved_scaling_pipeline_reproduces_scaled_values(spark, messy, store):
    scaled_df = features.standardize_features(spark, messy, store.path)
    member_df = spark.createDataFrame(
        run_sql(messy, f"FROM ({features_sql.FEATURE_TABLE}) WHERE msno = 'shared'")
    )
    actual_df = scaled_values(
        load_pipeline(store.table("scaling")), with_vector(member_df)
    )
    assert actual_df.count() == store.table("scaling").read().count() == SLOT_COUNT
    assert_same_table(actual_df, scaled_df.where("msno = 'shared'"))


def test_single_example_scales_to_zero_and_has_no_pca_components(spark, one_member):
    assert [
        row.scaled for row in features.standardize_features(spark, one_member).collect()
    ] == [0] * SLOT_COUNT
    assert features.pca_features(spark, one_member).isEmpty()


def test_pca_components_match_numpy_eigendecomposition(spark, small, store):
    def pivot_to_matrix(table, pivot_column: str, value_column: str) -> np.ndarray:
        return (
            table.to_pandas()
            .pivot(index="msno", columns=pivot_column, values=value_column)
            .to_numpy()
        )

    result = features.pca_features(spark, small, store.path).toArrow()
    vectors = pivot_to_matrix(
        run_sql(small, features_sql.STANDARDIZED_SLOTS), "slot", "scaled"
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T))
    scores = pivot_to_matrix(result, "component", "score")
    expected = vectors @ eigenvectors[:, :-11:-1]
    np.testing.assert_allclose(
        pivot_to_matrix(result, "component", "eigenvalue")[0],
        eigenvalues[:-11:-1],
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        scores * np.sign((scores * expected).sum(axis=0)), expected, atol=1e-8
    )

    examples_df = with_vector(
        spark.createDataFrame(run_sql(small, features_sql.FEATURE_TABLE))
    )
    assert_same_table(
        component_scores(load_pipeline(store.table("components")), examples_df), result
    )


def test_strict_validation_writes_its_report_before_failing(
    spark, messy, one_member, store
):
    with pytest.raises(
        InvalidInputError, match="payment_method_id.*transaction_date.*city"
    ):
        profiles.validate_feature_inputs(spark, messy, store.path, strict=True)
    assert store.table("input_validation").read().count() == 23
    assert (
        profiles.validate_feature_inputs(spark, one_member, strict=True).count() == 23
    )
