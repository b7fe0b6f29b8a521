"""Write the results of validating a delivery. Ingesting a delivery is idempotent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from lapsewatch.errors import InvalidInputError
from lapsewatch.sources.csv_lines import get_accepted_rows, count_lines_by_file
from lapsewatch.sources.schemas import Feed
from lapsewatch.sources.store import Store, StoredTable, log_rows


def get_ingested_table(store: Store, feed: Feed) -> StoredTable:
    """Return the table of a feed's accepted rows. Its `applied_files` holds the per-file line counts."""
    return store.table(f"ingested_{feed.name}")


def append_accepted_rows(
    table: StoredTable, validated_df: DataFrame, feed: Feed, aggs: Sequence[Column] = ()
) -> None:
    """Append the accepted rows, recording each file's line counts and any extra `aggs` in the same commit."""
    report_df = count_lines_by_file(validated_df, *aggs)
    table.append(get_accepted_rows(validated_df, feed), files=report_df)
    log_rows(f"ingested {feed.name}", report_df)


def quarantine_rejected_lines(store: Store, rejected_df: DataFrame) -> DataFrame:
    """Append rejected lines that are not already quarantined, and return the full quarantine table."""
    table = store.table("quarantine")
    if table.exists():
        rejected_df = rejected_df.join(
            table.read(), ["feed", "file_name", "line_no"], "left_anti"
        )
    table.append(rejected_df)
    return table.read()


def require_no_rejects(validated_df: DataFrame) -> None:
    """Raise InvalidInputError for the first rejected line, if there is one."""
    line = (
        validated_df.filter("status = 'rejected'")
        .orderBy("file_name", "line_no")
        .first()
    )
    if line:
        field_suffix = "" if line.field_no is None else f" at field {line.field_no}"
        raise InvalidInputError(
            f"{line.file_name}, line {line.line_no}: {line.reason}{field_suffix}"
        )
