"""Jobs that build feature tables and prepare examples for training."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.dates import month_ends, filter_on_or_before
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models import scaling
from lapsewatch.models.saved import save_pipeline
from lapsewatch.models.scaling import COMPONENTS
from lapsewatch.operators import features, sampling, slots
from lapsewatch.operators.frames import union_all
from lapsewatch.operators.history import (
    collapse_tied_transactions,
    get_latest_transactions,
)
from lapsewatch.operators.sampling import RETAINED_SAMPLE_FRACTION, TRAIN_FRACTION
from lapsewatch.operators.usage import listening_totals, compute_totals_by_cutoff
from lapsewatch.plans.default_days import FIRST_SNAPSHOT, HISTORY_END, LABEL_CUTOFF
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.libsvm import read_libsvm, write_libsvm
from lapsewatch.sources.part_files import read_interval_parts
from lapsewatch.sources.scratch import materialize, create_small_dataframe
from lapsewatch.sources.store import Store


def get_feature_table(inputs: Inputs, interval_parts: str | None = None) -> DataFrame:
    """Return the labelled feature table, using stored features if available.

    Otherwise build it from the inputs, reading interval features from `interval_parts` if given.
    """
    if inputs.stored_features is not None:
        return features.attach_labels(inputs.labels, inputs.stored_features)
    intervals_df = (
        read_interval_parts(inputs.spark, interval_parts) if interval_parts else None
    )
    return features.feature_table(*inputs.histories, intervals_df)


def member_rows(inputs: Inputs) -> DataFrame:
    """Return features for labelled and unlabelled members, computing them if none are stored."""
    if inputs.stored_features is not None:
        return inputs.stored_features
    profiles_df = features.listener_profiles(
        inputs.members, listening_totals(inputs.logs)
    )
    return features.member_features(
        profiles_df, features.transaction_summary(inputs.transactions)
    )


def churn_feature_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    interval_parts: str | None = None,
) -> DataFrame:
    """Join label, profile, latest transaction, interval features and listening totals into one row per member.

    Writes `feature_table`, and its row and class counts as `feature_table_size`. If `interval_parts`
    is given, interval features are read from those part files instead of being recomputed.
    """
    store = Store(spark, output_dir)
    features_df = store.publish(
        "feature_table", get_feature_table(Inputs(spark, source), interval_parts)
    )
    store.report(
        "feature_table_size",
        sampling.count_classes_by_stage(features_df, {"joined": "true"}),
    )
    return features_df


def extended_feature_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add gap standard deviations, subscription length, lapses, and lookback stats and trends to the feature table.

    Writes `extended_feature_table`.
    """
    features_df = features.extended_feature_table(*Inputs(spark, source).histories)
    return Store(spark, output_dir).publish("extended_feature_table", features_df)


def point_in_time_training_set(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = LABEL_CUTOFF,
) -> DataFrame:
    """Build a point-in-time training set.

    To avoid leakage, features use only data up to `as_of` and labels come from later activity.
    Writes `training_sets/<as_of>` without modifying the training sets for other dates.
    """
    inputs = Inputs(spark, source)
    totals_df = compute_totals_by_cutoff(inputs.logs, [as_of])
    training_df = features.feature_table_as_of(
        inputs.members, inputs.transactions, totals_df, as_of
    )
    return Store(spark, output_dir).publish(f"training_sets/{as_of}", training_df)


def backfill_monthly_snapshots(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    first_month: date = FIRST_SNAPSHOT,
    last_month: date = HISTORY_END,
) -> DataFrame:
    """Backfill month-end snapshots of the interval and listening features over a range of months.

    Writes `snapshots/<date>` for each month end without a completed snapshot. The inputs are
    read once, regardless of how many snapshots are missing.
    """
    store = Store(spark, output_dir)
    tables_by_date = {
        day: store.table(f"snapshots/{day}")
        for day in month_ends(first_month, last_month)
    }
    if not tables_by_date:
        raise ValueError(
            f"first_month {first_month} lies after last_month {last_month}"
        )
    missing_dates = [day for day, table in tables_by_date.items() if not table.exists()]
    if missing_dates:
        inputs = Inputs(spark, source)
        shared_dfs = [
            collapse_tied_transactions(
                filter_on_or_before(
                    inputs.transactions, "transaction_date", missing_dates[-1]
                )
            ),
            compute_totals_by_cutoff(inputs.logs, missing_dates),
        ]
        transactions_df, totals_df = run_concurrently(
            spark, [partial(materialize, df) for df in shared_dfs]
        )

        def write_snapshot(day: date) -> None:
            tables_by_date[day].replace(
                features.feature_snapshot(transactions_df, totals_df, day)
            )

        run_concurrently(spark, [partial(write_snapshot, day) for day in missing_dates])
    return union_all(table.read() for table in tables_by_date.values())


def encode_member_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each member's profile: one-hot city, raw age, and indexed and one-hot registration channel."""
    return slots.encode_profiles(Inputs(spark, source).members)


def encode_latest_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each member's latest transaction: one-hot payment method and month, plus plan, price and flags."""
    return slots.encode_transactions(
        get_latest_transactions(Inputs(spark, source).transactions)
    )


def churn_feature_vectors(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Encode the feature table as labelled feature vectors with 105 slots.

    Writes each member's label and full vector to `examples`, and returns the non-zero slots.
    """
    examples_df = slots.with_slots(get_feature_table(Inputs(spark, source))).select(
        "msno", "is_churn", "slots"
    )
    return slots.explode_slots(
        Store(spark, output_dir).publish("examples", examples_df)
    ).filter("value != 0")


def downsample_retained(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    retained_share: float = RETAINED_SAMPLE_FRACTION,
) -> DataFrame:
    """Rebalance the classes by keeping all churners and randomly downsampling retained members.

    Writes the sampled rows to `balanced_features`, and class counts before and after to `class_balance`.
    """
    store = Store(spark, output_dir)
    features_df = materialize(
        get_feature_table(Inputs(spark, source)).withColumn(
            "kept", sampling.is_sampled(seed, retained_share)
        )
    )
    run_concurrently(
        spark,
        [
            partial(
                store.publish,
                "balanced_features",
                features_df.filter("kept").drop("kept"),
            ),
            partial(
                store.report,
                "class_balance",
                sampling.count_classes_by_stage(
                    features_df, {"before": "true", "after": "kept"}
                ),
            ),
        ],
    )
    return features_df.select("msno", "is_churn", "kept")


def train_test_split(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    retained_share: float = RETAINED_SAMPLE_FRACTION,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Rebalance the classes and randomly split the sampled examples into train and test sets.

    Writes `train_examples`, `test_examples`, and the size of each stage as `split_sizes`.
    """
    store = Store(spark, output_dir)
    splits_df = materialize(
        sampling.with_split(
            get_feature_table(Inputs(spark, source)), seed, retained_share, train_share
        )
    )

    def write_split(split: str) -> None:
        examples_df = slots.with_slots(splits_df.filter(F.col("split") == split))
        store.publish(
            f"{split}_examples", examples_df.select("msno", "is_churn", "slots")
        )

    write_report = partial(store.report, "split_sizes", sampling.split_sizes(splits_df))
    run_concurrently(
        spark,
        [partial(write_split, "train"), partial(write_split, "test"), write_report],
    )
    return splits_df.select("msno", "is_churn", "split")


def class_balance(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count churned and retained members after the joins, after rebalancing, and in the train and test sets."""
    return sampling.split_sizes(
        sampling.with_split(get_feature_table(Inputs(spark, source)), seed)
    )


def standardize_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Standardize each feature slot to zero mean and unit sample standard deviation.

    Saves the means and standard deviations to `scaling`, as both a table and a reusable pipeline.
    """
    vectors_df = slots.with_vector(
        materialize(get_feature_table(Inputs(spark, source)))
    )
    if vectors_df.isEmpty():
        return create_small_dataframe(spark, [], "msno string, slot int, scaled double")
    scaler = scaling.fit_scaler(vectors_df)
    pipeline = PipelineModel([scaler])
    save_pipeline(
        pipeline,
        scaling.describe_scaler(spark, scaler),
        Store(spark, output_dir).table("scaling"),
    )
    return scaling.scaled_values(pipeline, vectors_df)


def pca_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    components: int = COMPONENTS,
) -> DataFrame:
    """Project the standardized feature vectors onto their top principal components.

    Saves the loadings to `components`, as both a table and a reusable pipeline.
    """
    features_df = materialize(get_feature_table(Inputs(spark, source)))
    if len(features_df.select("msno").take(2)) < 2:
        return create_small_dataframe(
            spark, [], "msno string, component int, score double, eigenvalue double"
        )
    vectors_df = slots.with_vector(features_df)
    scaler = scaling.fit_scaler(vectors_df)
    pca = scaling.fit_pca(scaler.transform(vectors_df), components)
    pipeline = PipelineModel([scaler, pca])
    save_pipeline(
        pipeline,
        scaling.describe_components(spark, pca),
        Store(spark, output_dir).table("components"),
    )
    return scaling.component_scores(pipeline, vectors_df)


def libsvm_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the examples in LIBSVM format for other tools, and summarize the exported data.

    Writes `libsvm_examples`, reads it back, and returns counts and sums per label and feature index.
    """
    table = Store(spark, output_dir).table("libsvm_examples")
    write_libsvm(slots.with_slots(get_feature_table(Inputs(spark, source))), table)
    return (
        read_libsvm(spark, table.path, slots.SLOT_COUNT)
        .selectExpr("is_churn AS label", "posexplode(slots) AS (slot, value)")
        .groupBy("label", F.expr("slot + 1 AS feature_index"))
        .agg(
            F.count("*").alias("example_count"),
            F.expr("count_if(value != 0) AS nonzero_count"),
            F.sum("value").alias("value_sum"),
        )
    )
