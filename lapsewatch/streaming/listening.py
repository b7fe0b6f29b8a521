"""Streaming jobs on the listening logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_valid_dates
from lapsewatch.operators.lookback import (
    LOOKBACK_DAYS,
    compute_daily_moments,
    recent_moments,
    compute_stats_from_moments,
)
from lapsewatch.operators.merges import find_new_rows
from lapsewatch.operators.usage import finite_sum, compute_member_activity
from lapsewatch.sources.csv_lines import check_lines, rejected_lines
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.landing import append_accepted_rows, quarantine_rejected_lines
from lapsewatch.sources.receipts import DeliveryManifest
from lapsewatch.sources.schemas import LINES_SCHEMA, LOGS
from lapsewatch.sources.scratch import cached, materialize
from lapsewatch.sources.store import Store, StoredTable
from lapsewatch.sources.text_files import with_file_metadata, assign_line_numbers
from lapsewatch.streaming.runner import (
    update_state,
    create_file_stream_reader,
    read_history_stream,
    upsert_stream_aggregate,
    run_stream,
    get_state_table,
    to_stream_path,
)

_FILE_SUMMARY_AGGREGATES = (
    "min(if(status = 'accepted', log_date, NULL)) AS first_log_date",
    "max(if(status = 'accepted', log_date, NULL)) AS last_log_date",
    "coalesce(sum(if(status = 'accepted', total_secs, NULL)), 0D) AS total_secs",
)


def stream_ingest_user_logs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest listening-log CSV files as they land in a folder, and report each file's line counts by status.

    Appends accepted rows to `streamed_user_logs` and rejected lines to `quarantine`, and returns
    one row per file. The input can also be a Parquet table of lines; all its new part files then
    go into one batch, because a delivered file may span several of them.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)
    path = inputs.find(LOGS.lines)
    table = store.table("streamed_user_logs")
    has_line_numbers = inputs.is_parquet(path)
    if has_line_numbers:
        stream = spark.readStream.schema(LINES_SCHEMA).parquet(
            to_stream_path(inputs, path)
        )
    else:
        stream = with_file_metadata(
            create_file_stream_reader(inputs, files_per_batch).text(
                to_stream_path(inputs, path)
            )
        )

    def apply_batch(rows: DataFrame, _: int | None) -> None:
        lines_df = rows if has_line_numbers else assign_line_numbers(rows)
        DeliveryManifest(store, LOGS, lines_df).record()
        with cached(check_lines(table.unapplied(lines_df), LOGS)) as validated_df:
            # Appending the accepted rows marks their files as applied, so it must come last.
            quarantine_rejected_lines(store, rejected_lines(validated_df, LOGS))
            append_accepted_rows(
                table,
                validated_df,
                LOGS,
                [F.expr(column) for column in _FILE_SUMMARY_AGGREGATES],
            )

    run_stream(table, stream, apply_batch, every)
    return table.applied_files()


def stream_usage_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each member's listening totals and latest log date in `live_usage_totals`."""
    totals_df = compute_member_activity(
        read_history_stream(Inputs(spark, source), LOGS, files_per_batch, every)
    )
    return upsert_stream_aggregate(
        Store(spark, output_dir).table("live_usage_totals"), totals_df, every
    )


def stream_daily_usage(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily row counts, distinct listeners and total seconds in `live_daily_usage`, ignoring duplicate rows.

    Duplicates can arrive arbitrarily late, so the deduplication state would outgrow any state store. It is
    kept in two tables instead, and each batch adds only its new rows to the daily aggregates.
    """
    daily = Store(spark, output_dir).table("live_daily_usage")
    seen_rows = get_state_table(daily, "rows")
    seen_listeners = get_state_table(daily, "listeners")

    def apply_batch(logs_df: DataFrame, batch: int | None) -> None:
        new_logs_df = _append_new_rows(
            seen_rows, filter_valid_dates(logs_df, "log_date"), batch
        )
        new_listeners_df = _append_new_rows(
            seen_listeners, new_logs_df.select("log_date", "msno"), batch
        )
        partials_df = new_logs_df.selectExpr(
            "log_date", "1L AS log_rows", "0L AS listeners", "total_secs"
        ).unionByName(
            new_listeners_df.selectExpr(
                "log_date", "0L AS log_rows", "1L AS listeners", "0D AS total_secs"
            )
        )
        if daily.exists():
            partials_df = partials_df.unionByName(
                daily.read().join(
                    new_logs_df.select("log_date").distinct(), "log_date", "left_semi"
                )
            )
        totals_df = partials_df.groupBy("log_date").agg(
            F.sum("log_rows").alias("log_rows"),
            F.sum("listeners").alias("listeners"),
            finite_sum("total_secs").alias("total_secs"),
        )
        daily.upsert(totals_df, ["log_date"], batch=batch)

    run_stream(
        daily,
        read_history_stream(Inputs(spark, source), LOGS, files_per_batch, every),
        apply_batch,
        every,
    )
    return daily.read()


def stream_usage_lookback(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each member's 60-day listening means and standard deviations in `live_usage_lookback`.

    The state holds statistical moments per member and day. Days that expire from a member's window
    never re-enter it. Days that expire within their own batch are not stored; other expired days are
    dropped when the state is compacted.
    """
    stats = Store(spark, output_dir).table("live_usage_lookback")
    moments = get_state_table(stats, "moments")

    def apply_batch(logs_df: DataFrame, batch: int | None) -> None:
        updated_df = update_state(
            moments,
            compute_daily_moments(logs_df, LOOKBACK_DAYS),
            batch,
            recent_moments,
        )
        stats.upsert(compute_stats_from_moments(updated_df), ["msno"], batch=batch)

    run_stream(
        stats,
        read_history_stream(Inputs(spark, source), LOGS, files_per_batch, every),
        apply_batch,
        every,
    )
    return stats.read()


def _append_new_rows(
    state_table: StoredTable, rows: DataFrame, batch: int | None
) -> DataFrame:
    """Append the distinct rows that are not already in the state table, and return them."""
    rows = rows.distinct()
    if state_table.exists():
        rows = find_new_rows(materialize(rows), state_table.read(), "log_date")
    # Sort by date so that later batches can use Parquet statistics to skip unrelated dates.
    return state_table.append(rows.sortWithinPartitions("log_date"), batch=batch)
