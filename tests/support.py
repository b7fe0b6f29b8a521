"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, groupby
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lapsewatch.sources.schemas import FEEDS

_TYPES = {
    "string": pa.string(),
    "date": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
}
_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
SCHEMAS = {
    **{
        feed.table: pa.schema(
            {name: _TYPES[dtype] for name, dtype in feed.columns.items()}
        )
        for feed in FEEDS
    },
    **{feed.lines: _LINES_SCHEMA for feed in FEEDS},
}


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    schema = SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read all rows of an input table as tuples."""
    return _rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def write_text_files(output_dir: Path, lines: Iterable[Sequence]) -> str:
    """Write the rows of a raw lines table as text files, one per file name."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name, rows in groupby(sorted(lines), key=lambda row: row[0]):
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for _, _, line in rows), encoding="utf-8"
        )
    return str(output_dir)


def make_line_rows(file_name: str, *lines: str) -> list[tuple]:
    """Build the raw lines table rows for one input file."""
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def make_transaction_row(
    msno, day, expiry, auto_renew=1, cancel=0, payment_method=41, plan_days=30, price=99
) -> tuple:
    """Build a row for the transactions table."""
    return (
        msno,
        payment_method,
        plan_days,
        price,
        "99",
        auto_renew,
        day,
        expiry,
        cancel,
    )


def make_log_row(msno, day, seconds=100.0, plays=1.0) -> tuple:
    """Build a row for the user logs table."""
    return (msno, day, *[plays] * 6, seconds)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_while_writing(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow `after` writes to a table to succeed, then fail the next one before its _SUCCESS marker is written."""
    original_save = DataFrameWriter.save
    write_counter = count()

    def save_or_fail(writer: DataFrameWriter, path: str) -> None:
        if Path(path).parent.name != table_name or next(write_counter) < after:
            return original_save(writer, path)
        original_save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise SimulatedJobFailure(f"stopped while writing {table_name}")

    with mock.patch.object(DataFrameWriter, "save", save_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException),
            match="stopped while writing",
        ):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", None) or field.type)
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
