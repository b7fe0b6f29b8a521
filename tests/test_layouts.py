"""Tests for reading partitioned, typed and library-written history tables, including pruning and predicate pushdown."""

import re
from datetime import date

import pytest

from lapsewatch.functions.dates import filter_on_or_before, parse_date_column
from lapsewatch.operators import features, skew
from lapsewatch.operators.merges import find_new_rows
from lapsewatch.operators.usage import compute_member_activity
from lapsewatch.plans import ingest
from lapsewatch.sources.inputs import Inputs
from lapsewatch.sources.schemas import LOGS
from lapsewatch.sources.scratch import materialize, create_small_dataframe
from lapsewatch.sources.store import Store
from lapsewatch.streaming import runner
from lapsewatch.streaming.listening import stream_usage_totals
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_line_rows,
    make_log_row,
    settings,
    stop_while_writing,
    write_tables,
    write_text_files,
)

LOG_ROWS = [
    make_log_row("a", "20161231"),
    make_log_row("a", "20170101"),
    make_log_row("b", "00010102"),
]
EXPECTED_TOTALS = [("a", 200.0, 2, date(2017, 1, 1)), ("b", 100.0, 1, date(1, 1, 2))]
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_query_plan(df, capsys) -> str:
    with settings(df.sparkSession, NO_BROADCAST_CONF):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("typed", [False, True], ids=["text", "dates"])
@pytest.mark.parametrize("partitioned", [False, True], ids=["flat", "partitioned"])
def test_parquet_layouts_are_read_streamed_and_pruned(
    spark, tmp_path, capsys, typed, partitioned
):
    source_df = create_small_dataframe(spark, LOG_ROWS, LOGS.history_schema)
    writer = (parse_date_column(source_df, "log_date") if typed else source_df).write
    writer.parquet(
        str(tmp_path / LOGS.table), partitionBy="log_date" if partitioned else None
    )
    logs_df = Inputs(spark, str(tmp_path)).logs
    assert_same_rows(compute_member_activity(logs_df).collect(), EXPECTED_TOTALS)
    assert_same_rows(
        stream_usage_totals(spark, str(tmp_path)).collect(), EXPECTED_TOTALS
    )

    filtered_df = filter_on_or_before(logs_df, "log_date", date(2016, 12, 31))
    filter_type = "PartitionFilters" if partitioned else "PushedFilters"
    assert (
        re.search(
            rf"{filter_type}: \[[^]]*2016-?12-?31", get_query_plan(filtered_df, capsys)
        )
        and filtered_df.count() == 2
    )


def test_stream_reads_only_committed_ingest_writes(spark, tmp_path):
    output = str(tmp_path / "out")
    ingested_source = {LOGS.table: f"{output}/ingested_user_logs"}
    for day in (1, 2):
        lines = make_line_rows(
            f"{day}.csv",
            "h",
            f"a,2017030{day},,,,,,,10",
            f"m{day},2017030{day},,,,,,,5",
        )
        delivery = write_tables(tmp_path / str(day), user_log_lines=lines)
        with stop_while_writing("ingested_user_logs"):
            ingest.ingest_user_logs(spark, delivery, output)
        batch_totals_df = compute_member_activity(
            ingest.ingest_user_logs(spark, delivery, output)
        )
        assert_same_table(
            stream_usage_totals(spark, ingested_source, output), batch_totals_df
        )
    with pytest.raises(ValueError, match="cannot be watched"):
        stream_usage_totals(spark, ingested_source, output, every="1 second")


def test_stream_rejects_unsupported_sources(spark, tmp_path):
    logs_df = create_small_dataframe(spark, LOG_ROWS, LOGS.history_schema)
    overwritten_table = Store(spark).table("replaced")
    overwritten_table.replace(logs_df)
    overwritten_table.replace(logs_df)
    csv_folder = write_text_files(
        tmp_path / "text", make_line_rows("logs.csv", "h", "a,20170301,,,,,,,1")
    )
    for source in (overwritten_table.path, csv_folder, logs_df):
        with pytest.raises(ValueError, match="stream"):
            stream_usage_totals(spark, {LOGS.table: source})


def test_stored_transactions_are_filtered_by_delivery_before_first_shuffle(
    spark, small, capsys
):
    stored_df = materialize(
        parse_date_column(Inputs(spark, small).transactions, "transaction_date")
    )
    incoming_df = materialize(
        stored_df.filter("transaction_date = DATE '2017-02-01'").distinct()
    )
    new_rows_df = find_new_rows(incoming_df, stored_df, "transaction_date")
    for df in (
        new_rows_df,
        features.transaction_summary_for_members(stored_df, incoming_df),
    ):
        _, plan_below_join = get_query_plan(df, capsys).split("BroadcastHashJoin")
        assert "Exchange" not in plan_below_join[: plan_below_join.index("FileScan")]
    assert (
        "EqualTo(transaction_date,2017-02-01)" in get_query_plan(new_rows_df, capsys)
        and new_rows_df.isEmpty()
    )


def test_results_are_unchanged_when_members_exceed_broadcast_limit(
    spark, messy, monkeypatch
):
    inputs = Inputs(spark, messy)
    members_df = materialize(inputs.labels.filter("is_churn = 1"))
    expected_df = features.transaction_summary(inputs.transactions).join(
        members_df, "msno", "left_semi"
    )
    monkeypatch.setattr(skew, "BROADCAST_HASHES", 0)
    assert_same_table(
        features.transaction_summary_for_members(inputs.transactions, members_df),
        expected_df,
    )
    assert_same_table(
        skew.skew_join_by_member(inputs.logs, members_df, 50, 0),
        inputs.logs.join(members_df, "msno"),
    )


def test_micro_batch_reads_only_affected_state_buckets(spark, capsys):
    state = Store(spark).table("state")
    members_df = spark.range(5_000).selectExpr("string(id) AS msno", "id")
    runner.update_state(state, members_df, 0, lambda df: df)
    updated_df = runner.update_state(
        state, members_df.filter("id IN (7, 8)"), 1, lambda df: df
    )
    assert re.search(
        r"PushedFilters: \[In\(bucket, \[\d+,\d+\]\)",
        get_query_plan(updated_df, capsys),
    )
    assert_same_rows(updated_df.collect(), [("7", 7), ("8", 8)] * 2)
