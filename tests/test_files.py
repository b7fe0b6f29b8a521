"""Tests for text file I/O: CSV deliveries and histories, part files and LIBSVM. Malformed lines are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from lapsewatch.errors import InvalidInputError
from lapsewatch.plans import ingest, ingest_sql, subscriptions, subscriptions_sql
from lapsewatch.sources.inputs import Inputs
from lapsewatch.sources.landing import get_ingested_table
from lapsewatch.sources.libsvm import read_libsvm, write_libsvm
from lapsewatch.sources.part_files import read_interval_parts, write_interval_parts
from lapsewatch.sources.schemas import INTERVAL_COLUMNS, LABELS, LOGS, TRANSACTIONS
from lapsewatch.sources.scratch import create_small_dataframe
from lapsewatch.sources.store import Store
from tests.messy import EDGE_CASE_IDS
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_line_rows,
    read_rows,
    run_sql,
    settings,
    stop_while_writing,
    write_tables,
    write_text_files,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9000",
    "spark.sql.files.openCostInBytes": "1",
}
MONDAY_LINES = make_line_rows(
    "monday.csv",
    "msno,is_churn",
    "a,01",
    "msno,is_churn",
    "MSNO,IS_CHURN",
    "b,0,extra",
    "",
    ",1",
)
TUESDAY_LINES = make_line_rows("tuesday.csv", "id,label", "a,0")


def read_part_file_lines(folder: str) -> list[str]:
    files = Path(folder.removeprefix("file:")).glob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_line_numbers_across_file_splits_match_lines_table(spark, small, tmp_path):
    folder = write_text_files(tmp_path, read_rows(small, LOGS.lines))
    with settings(spark, SMALL_PARTITIONS_CONF):
        accepted_df = ingest.ingest_user_logs(spark, {LOGS.lines: folder})
    assert_same_table(accepted_df, run_sql(small, ingest_sql.ACCEPTED_LOGS))


def test_ingest_handles_gzip_crlf_and_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "day 1+é 5%.csv").write_bytes(b"msno,is_churn\r\na,1\r\n\r\nb,0")
    (tmp_path / "day2.csv.gz").write_bytes(gzip.compress(b"msno,is_churn\nc,1\n"))
    assert_same_rows(
        ingest.ingest_churn_labels(spark, {LABELS.lines: str(tmp_path)}).collect(),
        [
            ("day 1+é 5%.csv", 2, "a", 1),
            ("day 1+é 5%.csv", 4, "b", 0),
            ("day2.csv.gz", 2, "c", 1),
        ],
    )


def test_ingest_processes_each_file_once_and_reports_line_counts(spark, tmp_path):
    monday_source = write_tables(tmp_path / "first", label_lines=MONDAY_LINES)
    combined_source = write_tables(
        tmp_path / "both", label_lines=MONDAY_LINES + TUESDAY_LINES
    )
    output = str(tmp_path / "out")
    ingest.ingest_churn_labels(spark, monday_source, output)
    with stop_while_writing("ingested_labels"):
        ingest.ingest_churn_labels(spark, combined_source, output)
    ingest.ingest_churn_labels(spark, combined_source, output)
    assert_same_rows(
        ingest.ingest_churn_labels(spark, combined_source, output).collect(),
        [
            ("monday.csv", 2, "a", 1),
            ("monday.csv", 5, "b", 0),
            ("tuesday.csv", 2, "a", 0),
        ],
    )
    report_df = get_ingested_table(Store(spark, output), LABELS).applied_files()
    assert report_df.columns == [
        "file_name",
        "header_lines",
        "accepted_lines",
        "rejected_lines",
    ]
    assert_same_rows(
        report_df.collect(), [("monday.csv", 2, 2, 3), ("tuesday.csv", 1, 1, 0)]
    )


def test_strict_ingest_writes_nothing_when_delivery_has_malformed_line(spark, tmp_path):
    output = tmp_path / "out"
    invalid_source = write_tables(
        tmp_path / "dirty", label_lines=MONDAY_LINES + TUESDAY_LINES
    )
    with pytest.raises(
        InvalidInputError, match="monday.csv, line 4: bad_field at field 1"
    ):
        ingest.ingest_churn_labels(spark, invalid_source, str(output), strict=True)
    assert not output.exists()
    valid_source = write_tables(tmp_path / "clean", label_lines=TUESDAY_LINES)
    assert (
        ingest.ingest_churn_labels(
            spark, valid_source, str(output), strict=True
        ).count()
        == 1
    )


def test_quarantine_records_first_rejection_reason_and_is_idempotent(spark, tmp_path):
    source = write_tables(tmp_path / "in", label_lines=MONDAY_LINES)
    ingest.quarantine_bad_lines(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        ingest.quarantine_bad_lines(spark, source, str(tmp_path / "out")).collect(),
        [
            ("labels", "monday.csv", 4, "bad_field", 1, "MSNO,IS_CHURN"),
            ("labels", "monday.csv", 6, "too_few_fields", None, ""),
            ("labels", "monday.csv", 7, "empty_msno", None, ",1"),
        ],
    )


def test_csv_files_with_headers_produce_same_features_as_table(spark, small, tmp_path):
    header = ",".join(TRANSACTIONS.columns)
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in read_rows(small, TRANSACTIONS.table)
    ]
    first_file_rows = make_line_rows(
        "a.csv", header, *lines[:99], header, *lines[99:7000]
    )
    write_text_files(
        tmp_path / TRANSACTIONS.table,
        first_file_rows + make_line_rows("b.csv", header.upper(), *lines[7000:]),
    )
    with settings(
        spark, {**SMALL_PARTITIONS_CONF, "spark.sql.files.maxPartitionBytes": "100000"}
    ):
        features_df = subscriptions.subscription_interval_features(spark, str(tmp_path))
    assert_same_table(features_df, run_sql(small, subscriptions_sql.INTERVAL_FEATURES))


def test_csv_history_keeps_rows_with_malformed_fields(spark, tmp_path):
    header = "id,city,age,gender,channel"
    write_text_files(
        tmp_path,
        make_line_rows(
            "members.csv", header, "a,1,abc,male,9,x", header, "b,2", "", ",1"
        ),
    )
    assert_same_rows(
        Inputs(spark, str(tmp_path)).members.collect(),
        [("a", 1, None, "male", 9), ("b", 2, None, None, None)],
    )


def test_accepts_dataframe_input_with_typed_dates(spark):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in TRANSACTIONS.columns.items()
    )
    transactions_df = create_small_dataframe(
        spark,
        [("a", 41, 30, 99, "99", 1, date(2017, 3, 1), date(2017, 3, 31), 0)],
        schema,
    )
    current_df = subscriptions.current_subscription(
        spark, {TRANSACTIONS.table: transactions_df}
    )
    assert_same_rows(
        current_df.collect(), [("a", date(2017, 3, 1), date(2017, 3, 31), 30, 3)]
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="member_transactions"):
        subscriptions.latest_transaction(spark, str(tmp_path))


def test_part_files_are_plain_csv_and_round_trip_ids_and_values(spark, tmp_path):
    schema = ", ".join(
        ["msno string", *(f"{name} double" for name in INTERVAL_COLUMNS)]
    )
    table = Store(spark, str(tmp_path)).table("interval_features")
    folder = write_interval_parts(
        create_small_dataframe(spark, [("ab+/=", *map(float, range(9)))], schema), table
    )
    assert read_part_file_lines(folder) == ["ab+/=,0.0,1.0,2.0,3.0,4.0,5.0,6.0,7.0,8.0"]
    assert read_interval_parts(spark, f"{folder}/part-*").count() == 1

    ids = [*EDGE_CASE_IDS, '"', '""', "\\", 'a\\"', "a\r\nb", "a\rb", "\t", " ", "a\n"]
    rows = [
        (msno, 1 / 3, 2**0.5, 1e-7, 3652058.0, 12345678.9, 0.0, 0.1, 1e21, 5.0)
        for msno in ids
    ]
    write_interval_parts(create_small_dataframe(spark, rows, schema), table)
    assert sorted(
        map(tuple, read_interval_parts(spark, table.path).collect())
    ) == sorted(rows)


def test_libsvm_lines_list_nonzero_slots_at_full_precision(spark, tmp_path):
    rows = [
        (1, [0.0, 1 / 3, -2.0, 0.0]),
        (1, [0.0, 1 / 3, -2.0, 0.0]),
        (0, [1e-9, 0.0, 0.0, 0.0]),
    ]
    table = Store(spark, str(tmp_path)).table("examples")
    folder = write_libsvm(
        create_small_dataframe(spark, rows, "is_churn int, slots array<double>"), table
    )
    assert read_part_file_lines(folder) == [
        "0 1:1.0E-9",
        *["1 2:0.3333333333333333 3:-2.0"] * 2,
    ]
    assert sorted(map(tuple, read_libsvm(spark, table.path, 4).collect())) == sorted(
        rows
    )
