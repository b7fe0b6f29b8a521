"""Comma-separated lines read by position: no quoting, no trimming, and an empty field is null.

A file's header is its first line. Files get concatenated upstream, so every line that equals the
header is a header too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import real_day
from lapsewatch.functions.fence import add_pushdown_barrier
from lapsewatch.functions.numbers import strict_decimal, strict_integer
from lapsewatch.sources.schemas import Feed
from lapsewatch.sources.scratch import materialize

_PARSERS = {
    "string": F.col,
    "int": strict_integer,
    "double": strict_decimal,
    "date": real_day,
}


def check_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse delivered lines, keeping one row for each.

    Adds the feed's typed columns and a `status` of 'header', 'accepted' or 'rejected'. A rejected
    line has a `reason`, and for 'bad_field' the zero-based `field_no` of its first bad field.
    """
    parsed = _with_fields(_mark_headers(lines), feed).withColumns(
        {name: _PARSERS[kind](f"{name}_text") for name, kind in feed.columns.items()}
    )
    reason = f"""
        CASE WHEN size(fields) < {len(feed.columns)} THEN 'too_few_fields'
             WHEN msno IS NULL THEN 'empty_msno'
             WHEN first_bad_field IS NOT NULL THEN 'bad_field'
        END"""
    checked = (
        parsed.withColumn("first_bad_field", _first_invalid_field(feed))
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            "file_name",
            "line_no",
            "line",
            "CASE WHEN is_header THEN 'header' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END status",
            "reason",
            "CASE WHEN reason = 'bad_field' THEN first_bad_field END AS field_no",
            *feed.columns,
        )
    )
    return add_pushdown_barrier(checked, "status")


def get_accepted_rows(checked: DataFrame, feed: Feed) -> DataFrame:
    """The typed rows of the accepted lines, with their file and line number."""
    return checked.filter("status = 'accepted'").select(
        "file_name", "line_no", *feed.columns
    )


def rejected_lines(checked: DataFrame, feed: Feed) -> DataFrame:
    """The rejected lines, unchanged, with the feed's name and the reason."""
    return checked.filter("status = 'rejected'").select(
        F.lit(feed.name).alias("feed"),
        "file_name",
        "line_no",
        "reason",
        "field_no",
        "line",
    )


def count_lines_by_file(checked: DataFrame, *extra: Column) -> DataFrame:
    """Header, accepted and rejected lines per file, followed by any `extra` aggregates."""
    statuses = ("header", "accepted", "rejected")
    counts = [
        F.expr(f"count_if(status = '{status}') AS {status}_lines")
        for status in statuses
    ]
    return checked.groupBy("file_name").agg(*counts, *extra)


def parse_history_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Read lines that are free of headers as a history table, dirt included.

    Unlike a delivery, a history keeps a row that has a bad field: dates stay text, and a missing
    field or a bad number is null. Only lines without a member id are left out.
    """
    parsers = {**_PARSERS, "date": F.col}
    columns = [
        parsers[kind](f"{name}_text").alias(name)
        for name, kind in feed.columns.items()
        if name != "msno"
    ]
    # Joins and filters copy the expression of the id, so it is taken without splitting the whole line.
    rows = _with_fields(lines, feed).select(
        F.substring_index("line", ",", 1).alias("msno"), *columns
    )
    return rows.filter("msno != ''")


def _mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header` to a table of (file_name, line_no, line).

    The join is on the text as well as the file, so that one huge file is still spread over all
    tasks when there are too many files to broadcast their headers.
    """
    headers = lines.groupBy("file_name").agg(F.expr("min_by(line, line_no) AS line"))
    marked = materialize(headers).withColumn("is_header", F.lit(True))
    return lines.join(marked, ["file_name", "line"], "left").fillna(
        {"is_header": False}
    )


def _with_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    texts = {
        f"{name}_text": F.expr(
            f"CASE WHEN get(fields, {position}) != '' THEN get(fields, {position}) END"
        )
        for position, name in enumerate(feed.columns)
    }
    return lines.withColumn(
        "fields", F.split("line", ",", len(feed.columns) + 1)
    ).withColumns(texts)


def _first_invalid_field(feed: Feed) -> Column:
    def is_bad(name: str) -> str:
        if name == "is_churn":
            return "(is_churn IN (0, 1)) IS NOT TRUE"
        return f"{name} IS NULL AND {name}_text IS NOT NULL"

    cases = [
        f"WHEN {is_bad(name)} THEN {position}"
        for position, (name, kind) in enumerate(feed.columns.items())
        if kind != "string"
    ]
    return F.expr(f"CASE {' '.join(cases)} END")
