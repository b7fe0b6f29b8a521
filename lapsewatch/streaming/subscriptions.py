"""Streaming jobs that process subscription transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.dates import day_literal
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.classifiers import ChurnModel, fit_decision_tree
from lapsewatch.operators.features import listener_profiles, member_features
from lapsewatch.operators.history import (
    collapse_tied_transactions,
    get_latest_transactions,
    merge_entries,
)
from lapsewatch.operators.intervals import summarize_history
from lapsewatch.operators.skew import prefilter_by_members
from lapsewatch.operators.subscriptions import (
    GRACE_DAYS,
    find_churn_events,
    get_days_with_expiry,
)
from lapsewatch.operators.usage import listening_totals
from lapsewatch.plans.training import draw_sample
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.schemas import INTERVAL_COLUMNS, TRANSACTIONS
from lapsewatch.sources.scratch import materialize, create_small_dataframe
from lapsewatch.sources.store import Store, StoredTable
from lapsewatch.streaming.runner import (
    update_state,
    append_state,
    read_history_stream,
    upsert_stream_aggregate,
    run_stream,
    read_member_state,
    get_state_table,
)

_EVENT_KEY = ["msno", "transaction_date"]


def stream_latest_transaction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each member's latest transaction into `live_latest_transaction`, regardless of arrival order."""
    latest = get_latest_transactions(
        read_history_stream(Inputs(spark, source), TRANSACTIONS, files_per_batch, every)
    )
    return upsert_stream_aggregate(
        Store(spark, output_dir).table("live_latest_transaction"), latest, every
    )


def stream_interval_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the nine interval features in `live_interval_features`.

    A late-arriving row can change any of a member's intervals, so the state holds each member's
    history entries, and the features are recomputed from them for the members in each micro-batch.
    """
    features_table = Store(spark, output_dir).table("live_interval_features")
    state_table = get_state_table(features_table, "entries")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        summary = summarize_history(
            update_state(
                state_table,
                collapse_tied_transactions(batch_df),
                batch_id,
                merge_entries,
            )
        )
        features_table.upsert(
            summary.select("msno", *INTERVAL_COLUMNS), ["msno"], batch=batch_id
        )

    stream = read_history_stream(
        Inputs(spark, source), TRANSACTIONS, files_per_batch, every
    )
    run_stream(features_table, stream, process_batch, every)
    return features_table.read()


def stream_churn_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Rescore members with a saved decision tree as their transactions arrive, upserting into `live_churn_scores`.

    Uses the model at `model_path`, defaulting to `churn_tree` in the output directory, which is trained on
    the first run if missing. Profiles and listening totals are stored on the first run and never refreshed.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    scores_table = store.table("live_churn_scores")
    state_table = get_state_table(scores_table, "entries")
    profiles_table = get_state_table(scores_table, "profiles")

    def load_or_build_profiles() -> DataFrame:
        if not profiles_table.exists():
            profiles_table.replace(
                listener_profiles(inputs.members, listening_totals(inputs.logs))
            )
        return profiles_table.read()

    def load_or_train_model() -> ChurnModel:
        model_table = (
            StoredTable(spark, model_path) if model_path else store.table("churn_tree")
        )
        if not model_path and not model_table.exists():
            fit_decision_tree(draw_sample(inputs, seed), seed).save(model_table)
        return ChurnModel.load(model_table)

    profiles, model = run_concurrently(
        spark, [load_or_build_profiles, load_or_train_model]
    )

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        summary = summarize_history(
            update_state(
                state_table,
                collapse_tied_transactions(batch_df),
                batch_id,
                merge_entries,
            )
        )
        features_df = member_features(profiles, summary).withColumnRenamed(
            "transaction_date", "last_transaction_date"
        )
        scores_table.upsert(
            model.score_members(features_df, "last_transaction_date"),
            ["msno"],
            batch=batch_id,
        )

    run_stream(
        scores_table,
        read_history_stream(inputs, TRANSACTIONS, files_per_batch, every),
        process_batch,
        every,
    )
    return scores_table.read()


def stream_churn_events(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect subscriptions whose grace period ends with no further transaction, upserting into `live_churn_events`.

    The event-time horizon is the maximum transaction date seen so far. An event invalidated by a
    late-arriving transaction is soft-deleted (marked `withdrawn`) and excluded from the result.
    """
    events_table = Store(spark, output_dir).table("live_churn_events")
    state_table = get_state_table(events_table, "days")

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        new_days = append_state(
            state_table, get_days_with_expiry(batch_df), batch_id, _merge_days
        )
        # The horizon is stored in the same commit as the events evaluated up to it.
        horizon_df = events_table.applied_files()
        prev_horizon = (
            None if horizon_df is None else horizon_df.agg(F.max("horizon")).first()[0]
        )
        horizon = new_days.agg(
            F.greatest(F.max("transaction_date"), day_literal(prev_horizon))
        ).first()[0]
        if horizon_df is None:
            changes = find_churn_events(new_days, day_literal(horizon)).withColumn(
                "withdrawn", F.lit(False)
            )
        else:
            changes = _compute_event_changes(
                state_table,
                new_days,
                events_table.read(),
                prev_horizon or date.min,
                horizon,
            )
        events_table.upsert(
            changes,
            _EVENT_KEY,
            files=create_small_dataframe(spark, [(horizon,)], "horizon date"),
            batch=batch_id,
        )

    stream = read_history_stream(
        Inputs(spark, source), TRANSACTIONS, files_per_batch, every
    )
    run_stream(events_table, stream, process_batch, every)
    return events_table.read().filter("NOT withdrawn").drop("withdrawn")


def _merge_days(days: DataFrame) -> DataFrame:
    return days.groupBy(*_EVENT_KEY).agg(F.max("expire_date").alias("expire_date"))


def _compute_event_changes(
    days: StoredTable,
    new_days: DataFrame,
    stored_events: DataFrame,
    prev_horizon: date,
    horizon: date | None,
) -> DataFrame:
    """Return the events inserted, updated or withdrawn by a micro-batch.

    Only members with a new row, or whose grace period has expired since the previous batch, can be
    affected. Grace periods can only expire when the horizon advances.
    """
    members = new_days.select("msno")
    if horizon and horizon > prev_horizon:
        lower_bound, upper_bound = (
            F.date_sub(day_literal(day), GRACE_DAYS) for day in (prev_horizon, horizon)
        )
        expired_df = days.read().filter(
            (F.col("expire_date") > lower_bound) & (F.col("expire_date") <= upper_bound)
        )
        members = members.union(expired_df.select("msno"))
    members = materialize(members.distinct())
    event_struct = "struct(expire_date, churn_date, returned_on)"
    current_events = find_churn_events(
        _merge_days(read_member_state(days, members)), day_literal(horizon)
    )
    prev_events = prefilter_by_members(
        stored_events.filter("NOT withdrawn"), members
    ).join(members, "msno", "left_semi")
    return (
        current_events.selectExpr(*_EVENT_KEY, f"{event_struct} AS now")
        .join(
            prev_events.selectExpr(*_EVENT_KEY, f"{event_struct} AS before"),
            _EVENT_KEY,
            "full",
        )
        .filter("NOT now <=> before")
        .selectExpr(
            *_EVENT_KEY, "coalesce(now, before) AS event", "now IS NULL AS withdrawn"
        )
        .select(*_EVENT_KEY, "event.*", "withdrawn")
    )
