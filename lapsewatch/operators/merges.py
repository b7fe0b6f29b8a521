"""Change detection for merging an incoming batch into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import filter_matching_dates
from lapsewatch.operators.skew import prefilter_by_members

# A row's source position. The latest record has the greatest file name, then the greatest line number.
POSITION_COLUMNS = ("file_name", "line_no")


def get_latest_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each member's latest row by POSITION_COLUMNS if newer than any existing row. Nulls sort lowest."""
    position = F.struct(*POSITION_COLUMNS)
    latest_record = F.max_by(
        F.struct(*(name for name in existing.columns if name != "msno")), position
    )
    existing_positions = existing.filter("file_name IS NOT NULL").select(
        "msno", position.alias("held")
    )
    return (
        incoming.groupBy("msno")
        .agg(latest_record.alias("last"))
        .select("msno", "last.*")
        .join(existing_positions, "msno", "left")
        .filter(F.col("held").isNull() | (position > F.col("held")))
        .drop("held")
    )


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tag each row of `after` with its `change` relative to `before`: 'inserted', 'updated' or 'unchanged'."""
    values_expr = (
        f"struct({', '.join(name for name in after.columns if name != 'msno')})"
    )
    change_expr = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {values_expr} THEN 'unchanged' ELSE 'updated' END"
    return after.join(
        before.selectExpr("msno", f"{values_expr} AS earlier"), "msno", "left"
    ).selectExpr(*after.columns, f"{change_expr} AS change")


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, date_column: str
) -> DataFrame:
    """Return the incoming rows that are not in `existing`, using null-safe equality on all columns.

    `incoming` must be deduplicated and should be file-backed. Equal rows share the same member and
    `date_column` value, so `existing` is prefiltered to the incoming members and dates before any shuffle.
    """
    columns = incoming.columns
    candidates = _pack_into_struct(incoming, columns)
    prefiltered = prefilter_by_members(
        filter_matching_dates(existing, date_column, incoming), incoming
    )
    existing_structs = _pack_into_struct(prefiltered, columns).distinct()
    return candidates.join(existing_structs, "whole_row", "left_anti").select(
        "whole_row.*"
    )


def _pack_into_struct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.struct(*columns).alias("whole_row"))
