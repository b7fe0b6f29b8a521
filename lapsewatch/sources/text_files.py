"""Process text files as DataFrames of lines. Large files are split across tasks like any other input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.sources.receipts import (
    compute_file_fingerprints,
    file_name_conflict_error,
)
from lapsewatch.sources.scratch import materialize


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path, file name and split byte offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line and any duplicates of it, without the cost of numbering the lines."""
    headers_df = (
        lines_df.filter("split_start = 0")
        .withColumn("row_id", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("line", "row_id").alias("line"))
    )
    return lines_df.join(materialize(headers_df), ["file_path", "line"], "left_anti")


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return (file_name, line_no, line), with one-based line numbers within each file.

    Row ids are consecutive within a split, so a running total of split sizes avoids sorting a file in
    a single task. The ids are materialized first, because a second scan may split files differently.
    Files with the same name in different folders are deduplicated if identical, and raise InvalidInputError if not.
    """
    indexed_df = materialize(
        lines_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    split_keys = ["file_path", "file_name", "split_start"]
    splits_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = materialize(
        splits_df.select(
            *split_keys,
            (cumulative_lines - F.col("last_id")).alias("shift"),
            F.expr(
                "file_path != min(file_path) OVER (PARTITION BY file_name) AS is_namesake"
            ),
        )
    )
    numbered_df = indexed_df.join(offsets_df, split_keys).withColumn(
        "line_no", F.expr("row_id + shift")
    )
    if not offsets_df.filter("is_namesake").isEmpty():
        fingerprints_df = (
            compute_file_fingerprints(numbered_df, "file_path")
            .select("file_name", "content")
            .distinct()
        )
        if (
            conflict := fingerprints_df.groupBy("file_name")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise file_name_conflict_error(conflict.file_name)
    return numbered_df.filter("NOT is_namesake").select("file_name", "line_no", "line")
