"""Locate and read a job's input tables."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.sources.csv_lines import parse_history_lines
from lapsewatch.sources.folders import find_first_data_file, glob_paths
from lapsewatch.sources.schemas import (
    LABELS,
    LINES_SCHEMA,
    LOGS,
    MEMBERS,
    TRANSACTIONS,
    Feed,
)
from lapsewatch.sources.store import StoredTable
from lapsewatch.sources.text_files import (
    with_file_metadata,
    assign_line_numbers,
    drop_headers,
)

# A folder with each input as NAME.parquet, NAME.csv or NAME, or a mapping from input name to path or DataFrame.
Source = str | Mapping[str, str | DataFrame]

# The per-member feature table, updated by each delivery.
STORED_FEATURES = "member_features"


def locate_input(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the named input in a folder, or None if it is missing."""
    paths = (
        f"{folder.rstrip('/')}/{name}{suffix}" for suffix in (".parquet", ".csv", "")
    )
    return next((path for path in paths if glob_paths(spark, path)), None)


def locate_stored_features(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a folder's stored features, unless it also has logs, which may be newer."""
    return (
        None
        if locate_input(spark, folder, LOGS.table)
        else locate_input(spark, folder, STORED_FEATURES)
    )


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Select and cast the feed's columns. Dates stay dates; numeric dates such as 20170131 become strings."""
    source_types = dict(df.dtypes)

    def cast_sql(name: str, dtype: str) -> str:
        is_yyyymmdd = dtype == "date" and not source_types.get(name, "").startswith(
            ("date", "timestamp")
        )
        return f"CAST({name} AS {'string' if is_yyyymmdd else dtype}) AS {name}"

    return df.selectExpr(
        *(cast_sql(name, dtype) for name, dtype in feed.columns.items())
    )


class Inputs:
    """Lazy access to the history tables and delivered lines of a source."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    @cached_property
    def members(self) -> DataFrame:
        """One profile per member."""
        return self.history(MEMBERS)

    @cached_property
    def labels(self) -> DataFrame:
        """One churn label per labelled member."""
        return self.history(LABELS)

    @cached_property
    def transactions(self) -> DataFrame:
        """Payments and cancellations."""
        return self.history(TRANSACTIONS)

    @cached_property
    def logs(self) -> DataFrame:
        """Listening activity per member and day."""
        return self.history(LOGS)

    @cached_property
    def stored_features(self) -> DataFrame | None:
        """The stored features, if the source mapping includes them or the source folder has them but no logs."""
        if isinstance(self.source, Mapping):
            path_or_df = self.source.get(STORED_FEATURES)
        else:
            path_or_df = locate_stored_features(self.spark, str(self.source))
        return (
            StoredTable(self.spark, path_or_df).read()
            if isinstance(path_or_df, str)
            else path_or_df
        )

    @property
    def histories(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Labels, members, transactions and logs, in the argument order that operators expect."""
        loaders = [
            lambda: self.labels,
            lambda: self.members,
            lambda: self.transactions,
            lambda: self.logs,
        ]
        return tuple(run_concurrently(self.spark, loaders))

    def history(self, feed: Feed) -> DataFrame:
        """Read a feed's history from a DataFrame, a StoredTable, Parquet, or CSV files with headers."""
        path_or_df = self.find(feed.table)
        if isinstance(path_or_df, DataFrame):
            df = path_or_df
        elif (table := StoredTable(self.spark, path_or_df)).was_started():
            df = table.read()
        elif self.is_parquet(path_or_df):
            df = self.parquet_rows(path_or_df, feed)
        else:
            df = parse_history_lines(
                drop_headers(with_file_metadata(self.spark.read.text(path_or_df))), feed
            )
        return cast_to_feed_schema(df, feed)

    def parquet_rows(self, path: str, feed: Feed) -> DataFrame:
        """Read Parquet with the files' own schema, or with the feed's history schema if there are no files."""
        data_file = find_first_data_file(self.spark, path)
        if data_file is None:
            return self.spark.read.schema(feed.history_schema).parquet(path)
        df = self.spark.read.parquet(path)
        # Partition type inference reads yyyyMMdd values as numbers, which would drop leading zeros.
        string_columns = {
            name
            for name, dtype in df.dtypes
            if f"/{name}=" in data_file and dtype != "date"
        }
        schema = ", ".join(
            f"`{name}` {'string' if name in string_columns else dtype}"
            for name, dtype in df.dtypes
        )
        return self.spark.read.schema(schema).parquet(path) if string_columns else df

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's delivery as (file_name, line_no, line) from a DataFrame, Parquet, or text files."""
        path_or_df = self.find(feed.lines)
        if isinstance(path_or_df, DataFrame):
            return path_or_df
        if self.is_parquet(path_or_df):
            return self.spark.read.schema(LINES_SCHEMA).parquet(path_or_df)
        return assign_line_numbers(with_file_metadata(self.spark.read.text(path_or_df)))

    def find(self, name: str) -> str | DataFrame:
        """Return the path or DataFrame of the named input."""
        if isinstance(self.source, Mapping):
            path_or_df = self.source.get(name)
        else:
            path_or_df = locate_input(self.spark, str(self.source), name)
        if path_or_df is None:
            raise FileNotFoundError(f"No input named {name} in {self.source}")
        return path_or_df

    def is_parquet(self, path: str) -> bool:
        """Return whether the path, or the first data file under it, has a .parquet extension."""
        if path.rstrip("/").endswith(".parquet"):
            return True
        return (find_first_data_file(self.spark, path) or "").endswith(".parquet")
