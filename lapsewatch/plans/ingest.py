"""Jobs that ingest raw CSV lines into typed tables.

Each job reads a table of lines or a directory of text files, and appends the accepted rows to
`ingested_<feed>` along with per-file counts of header, accepted and rejected lines. Previously
ingested files are skipped with a warning. The job fails before writing anything if a known file
name has different content, or if `strict` is set and any line is rejected.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.operators.frames import union_all
from lapsewatch.sources.csv_lines import check_lines, rejected_lines
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.landing import (
    get_ingested_table,
    require_no_rejects,
    append_accepted_rows,
    quarantine_rejected_lines,
)
from lapsewatch.sources.receipts import DeliveryManifest
from lapsewatch.sources.schemas import FEEDS, LABELS, LOGS, MEMBERS, TRANSACTIONS, Feed
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.store import Store


def ingest_members(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw member lines into a typed table, rejecting malformed lines."""
    return _ingest(spark, source, output_dir, strict, MEMBERS)


def ingest_churn_labels(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw label lines into a typed table, accepting only those with a member ID and a label of 0 or 1."""
    return _ingest(spark, source, output_dir, strict, LABELS)


def ingest_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw transaction lines into a typed table with parsed dates, rejecting malformed lines."""
    return _ingest(spark, source, output_dir, strict, TRANSACTIONS)


def ingest_user_logs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw listening log lines into a typed table, rejecting malformed lines."""
    return _ingest(spark, source, output_dir, strict, LOGS)


def quarantine_bad_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from all four feeds with a rejection reason, so they do not fail a job.

    Appends lines not already in `quarantine` and returns that table.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output_dir)

    def validate_feed(feed: Feed) -> tuple[DeliveryManifest, DataFrame]:
        lines = inputs.lines(feed)
        return DeliveryManifest(store, feed, lines), rejected_lines(
            check_lines(lines, feed), feed
        )

    manifests, rejected_dfs = zip(
        *run_concurrently(spark, [partial(validate_feed, feed) for feed in FEEDS]),
        strict=True
    )
    run_concurrently(spark, [manifest.record for manifest in manifests])
    return quarantine_rejected_lines(store, union_all(rejected_dfs))


def _ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    strict: bool,
    feed: Feed,
) -> DataFrame:
    store = Store(spark, output_dir)
    lines = Inputs(spark, source).lines(feed)
    table = get_ingested_table(store, feed)
    manifest = DeliveryManifest(store, feed, lines)
    validate_new_lines = partial(check_lines, table.unapplied(lines), feed)
    parsed_df = (
        validate_new_lines()
        if strict
        else run_concurrently(spark, [validate_new_lines, manifest.record])[0]
    )
    with cached(parsed_df.drop("line")) as validated_df:
        if strict:
            require_no_rejects(validated_df)
            manifest.record()
        append_accepted_rows(table, validated_df, feed)
    return table.read()
