"""Utilities for reading input directories as streams and running idempotent micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lapsewatch.operators.skew import prefilter_by_members
from lapsewatch.sources.folders import find_first_data_file, is_file
from lapsewatch.sources.inputs import Inputs, cast_to_feed_schema
from lapsewatch.sources.schemas import Feed
from lapsewatch.sources.scratch import short_lived_scratch, create_small_dataframe
from lapsewatch.sources.store import StoredTable

# Callback that takes a micro-batch and its batch ID. The last batch may be replayed after a restart.
ApplyBatch = Callable[[DataFrame, int | None], object]

# Number of member hash buckets. State is sorted by bucket, so a micro-batch reads only the buckets it affects.
STATE_BUCKETS = 1024


def create_file_stream_reader(
    inputs: Inputs, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader limited to `files_per_batch` new files per micro-batch."""
    reader = inputs.spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_stream_path(inputs: Inputs, path: str) -> str:
    """Convert a single file path to a glob that a file stream accepts. Directories and globs are unchanged."""
    parent_dir, separator, file_name = path.rpartition("/")
    return (
        f"{parent_dir}{separator}{{{file_name}}}"
        if is_file(inputs.spark, path)
        else path
    )


def read_history_stream(
    inputs: Inputs, feed: Feed, files_per_batch: int | None, every: str | None
) -> DataFrame:
    """Read a feed's existing and new history files as a stream. Unsupported layouts raise ValueError.

    Supports flat or partitioned Parquet, and tables that this library appends to. Each run reads such a table up
    to its last committed write, since a long-running query cannot tell an in-progress write from an abandoned one.
    """
    path = inputs.find(feed.table)
    if isinstance(path, DataFrame):
        raise ValueError(f"A stream needs the path of {feed.table}, not a DataFrame.")
    if (stored_table := StoredTable(inputs.spark, path)).was_started():
        if every:
            raise ValueError(
                f"The stored table {path} cannot be watched. Run the job after each write instead."
            )
        schema = stored_table.read().schema
        path = stored_table.appended_folders()
    elif inputs.is_parquet(path) or find_first_data_file(inputs.spark, path) is None:
        schema = inputs.parquet_rows(path, feed).schema
        path = to_stream_path(inputs, path)
    else:
        raise ValueError(
            f"A stream can follow only Parquet histories, which {path} is not."
        )
    return cast_to_feed_schema(
        create_file_stream_reader(inputs, files_per_batch).schema(schema).parquet(path),
        feed,
    )


def get_state_table(output_table: StoredTable, name: str) -> StoredTable:
    """Return a stream's named state table, stored next to the checkpoint whose batch IDs it shares."""
    return StoredTable(output_table.spark, f"{output_table.path}/_state/{name}")


def run_stream(
    output_table: StoredTable,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    every: str | None,
    mode: str = "append",
) -> None:
    """Run a streaming query that updates `output_table` via `apply_batch`, checkpointing in the table's directory.

    If no file has arrived yet, an empty batch is applied to create the table.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(output_table.spark):
            apply_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_table.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(apply_batch_with_cleanup)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        apply_batch(
            create_small_dataframe(output_table.spark, [], stream_df.schema.toDDL()),
            None,
        )


def upsert_stream_aggregate(
    output_table: StoredTable, aggregate_df: DataFrame, every: str | None
) -> DataFrame:
    """Upsert the changed rows of a per-member streaming aggregate on each micro-batch, and return the table.

    Rows hold complete values rather than deltas, so replaying a batch is idempotent.
    """
    run_stream(
        output_table,
        aggregate_df,
        lambda df, _: output_table.upsert(df, ["msno"]),
        every,
        mode="update",
    )
    return output_table.read()


def update_state(
    state_table: StoredTable,
    batch_df: DataFrame,
    batch_id: int | None,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append a micro-batch's partial aggregates to a state table and return the affected members' full state.

    `reduce_fn` merges or prunes accumulated state rows, and is applied whenever the table is compacted.
    """
    is_first_batch = not state_table.exists()
    appended_df = append_state(state_table, batch_df, batch_id, reduce_fn)
    return (
        appended_df
        if is_first_batch
        else reduce_fn(read_member_state(state_table, appended_df))
    )


def append_state(
    state_table: StoredTable,
    batch_df: DataFrame,
    batch_id: int | None,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append a micro-batch to a state table, sorted by member bucket, and return the appended rows."""

    def sort_by_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", _state_bucket()).sortWithinPartitions("bucket")

    state_table.compact_if_due(lambda state_df: sort_by_bucket(reduce_fn(state_df)))
    return state_table.append(sort_by_bucket(batch_df), batch=batch_id).drop("bucket")


def read_member_state(state_table: StoredTable, members_df: DataFrame) -> DataFrame:
    """Read the state rows for the given members. Parquet statistics let the scan skip all other buckets."""
    buckets = [
        str(bucket)
        for (bucket,) in members_df.select(_state_bucket()).distinct().collect()
    ]
    state_df = (
        state_table.read()
        .filter(f"bucket IN ({', '.join(buckets)})" if buckets else "false")
        .drop("bucket")
    )
    return prefilter_by_members(state_df, members_df).join(
        members_df, "msno", "left_semi"
    )


def _state_bucket() -> Column:
    return F.pmod(F.xxhash64("msno"), F.lit(STATE_BUCKETS))
