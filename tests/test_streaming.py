"""Tests for streaming jobs with incremental input, out-of-order data and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from lapsewatch.plans import ingest_sql, listening_sql, subscriptions_sql, training
from lapsewatch.sources import store as store_module
from lapsewatch.sources.schemas import FEEDS, LOGS, TRANSACTIONS
from lapsewatch.sources.store import Store
from lapsewatch.streaming import listening, subscriptions
from lapsewatch.streaming.listening_sql import (
    DAILY_USAGE,
    LOG_FILE_SUMMARY,
    TOTALS_WITH_LAST_DAY,
)
from lapsewatch.streaming.runner import get_state_table
from lapsewatch.streaming.subscriptions_sql import CHURN_EVENTS
from tests.support import (
    assert_same_table,
    read_rows,
    run_sql,
    stop_while_writing,
    make_transaction_row,
    write_rows,
    write_text_files,
)
from tests.support import make_log_row as log_row

STREAMING_CASES = {
    "live_usage_totals": (listening.stream_usage_totals, LOGS, TOTALS_WITH_LAST_DAY),
    "live_daily_usage": (listening.stream_daily_usage, LOGS, DAILY_USAGE),
    "live_usage_lookback": (
        listening.stream_usage_lookback,
        LOGS,
        listening_sql.LOOKBACK_STATS,
    ),
    "live_latest_transaction": (
        subscriptions.stream_latest_transaction,
        TRANSACTIONS,
        subscriptions_sql.LATEST_TRANSACTION,
    ),
    "live_interval_features": (
        subscriptions.stream_interval_features,
        TRANSACTIONS,
        subscriptions_sql.INTERVAL_FEATURES,
    ),
    "live_churn_events": (
        subscriptions.stream_churn_events,
        TRANSACTIONS,
        CHURN_EVENTS,
    ),
}


def split_into_micro_batches(rows: list[tuple], date_index: int) -> list[list[tuple]]:
    """Split rows into three date-ordered batches, with every fourth row arriving late in the last batch."""
    on_time = sorted(
        (row for i, row in enumerate(rows) if i % 4),
        key=lambda row: row[date_index] or "",
    )
    batch_size = len(on_time) // 3
    return [
        on_time[:batch_size],
        on_time[batch_size : 2 * batch_size],
        on_time[2 * batch_size :] + rows[::4],
    ]


@pytest.mark.parametrize("table", STREAMING_CASES)
def test_restarted_stream_matches_batch_result(
    spark, messy, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    job, feed, sql = STREAMING_CASES[table]
    first, second, third = split_into_micro_batches(
        read_rows(messy, feed.table), list(feed.columns.values()).index("date")
    )
    source = str(tmp_path)
    output = str(tmp_path / "out")
    write_rows(tmp_path / feed.table / "1.parquet", feed.table, first)
    write_rows(tmp_path / feed.table / "2.parquet", feed.table, second)
    with stop_while_writing(table, after=1):
        job(spark, source, output, files_per_batch=1)
    write_rows(tmp_path / feed.table / "3.parquet", feed.table, third)
    assert_same_table(
        job(spark, source, output, files_per_batch=1), run_sql(messy, sql)
    )


def test_state_excludes_days_outside_batch_lookback_window(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    start = date(2016, 9, 1)

    def run_batch(file_number: int, **days: list[int]) -> dict[str, tuple]:
        rows = [
            log_row(msno, f"{start + timedelta(day):%Y%m%d}", float(day))
            for msno in days
            for day in days[msno]
        ]
        write_rows(tmp_path / LOGS.table / f"{file_number}.parquet", LOGS.table, rows)
        stats = listening.stream_usage_lookback(spark, str(tmp_path), store.path)
        return {
            row.msno: (row.window_rows, row.total_secs_mean) for row in stats.collect()
        }

    assert run_batch(1, a=list(range(200)), b=[0, 1, 60]) == {
        "a": (60, 169.5),
        "b": (2, 30.5),
    }
    assert (
        get_state_table(store.table("live_usage_lookback"), "moments").read().count()
        == 62
    )
    assert run_batch(2, a=[200], b=[0, 2]) == {"a": (60, 170.5), "b": (3, 21.0)}


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    table = Store(spark, str(tmp_path / "out")).table("live_latest_transaction")

    def write_and_wait(msno: str) -> None:
        write_rows(
            tmp_path / "unfinished",
            TRANSACTIONS.table,
            [make_transaction_row(msno, "20170101", "20170131")],
        )
        (tmp_path / "unfinished").rename(
            tmp_path / TRANSACTIONS.table / f"{msno}.parquet"
        )
        deadline = time.monotonic() + 300
        while not (table.exists() and table.read().filter(f"msno = '{msno}'").count()):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    (tmp_path / TRANSACTIONS.table).mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = subscriptions.stream_latest_transaction
        stream_future = pool.submit(
            job, spark, str(tmp_path), str(tmp_path / "out"), every="1 second"
        )
        try:
            write_and_wait("a")
            write_and_wait("b")
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 2


def test_churn_event_is_emitted_by_event_time_and_retracted_by_late_arriving_payment(
    spark, tmp_path
):
    def run_batch(file_number: int, *rows: tuple) -> list[tuple]:
        write_rows(
            tmp_path / TRANSACTIONS.table / f"{file_number}.parquet",
            TRANSACTIONS.table,
            rows,
        )
        events = subscriptions.stream_churn_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [(row.msno, row.churn_date, row.returned_on) for row in events.collect()]

    assert (
        run_batch(
            1,
            make_transaction_row("a", "20170101", "20170131"),
            make_transaction_row("b", "20170301", "20171231"),
        )
        == []
    )
    assert run_batch(2, make_transaction_row("b", "20170302", "20171231")) == [
        ("a", date(2017, 3, 2), None)
    ]
    assert run_batch(3, make_transaction_row("a", "20170215", "20170317")) == []
    assert (
        Store(spark, str(tmp_path / "out"))
        .table("live_churn_events")
        .read()
        .first()
        .withdrawn
    )


def test_new_text_files_are_ingested_exactly_once(spark, small, tmp_path):
    lines = read_rows(small, LOGS.lines)
    landing = tmp_path / LOGS.lines
    store = Store(spark, str(tmp_path / "out"))
    last_file = max(lines)[0]
    landing.mkdir()
    assert listening.stream_ingest_user_logs(spark, str(tmp_path), store.path).isEmpty()

    write_text_files(landing, [line for line in lines if line[0] != last_file])
    with stop_while_writing("streamed_user_logs", after=1):
        listening.stream_ingest_user_logs(
            spark, str(tmp_path), store.path, files_per_batch=2
        )
    write_text_files(landing, [line for line in lines if line[0] == last_file])
    summary = listening.stream_ingest_user_logs(spark, str(tmp_path), store.path)

    assert_same_table(summary, run_sql(small, LOG_FILE_SUMMARY))
    assert_same_table(
        store.table("streamed_user_logs").read(),
        run_sql(small, ingest_sql.ACCEPTED_LOGS),
    )
    rejected = run_sql(
        small, f"FROM ({ingest_sql.REJECTED_LINES}) WHERE feed = 'user_logs'"
    )
    assert_same_table(store.table("quarantine").read(), rejected)


def test_streaming_scores_match_batch_scores_using_initially_saved_model(
    spark, messy, tmp_path
):
    first, second, third = split_into_micro_batches(
        read_rows(messy, TRANSACTIONS.table), 6
    )
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "out"))
    source = {feed.table: f"{messy}/{feed.table}.parquet" for feed in FEEDS} | {
        TRANSACTIONS.table: str(landing)
    }
    write_rows(landing / "1.parquet", TRANSACTIONS.table, first + second)
    with stop_while_writing("live_churn_scores"):
        subscriptions.stream_churn_scores(spark, source, store.path)
    write_rows(landing / "2.parquet", TRANSACTIONS.table, third)
    del source["churn_labels"]
    streamed_df = subscriptions.stream_churn_scores(spark, source, store.path)

    expected_members_sql = f"""
        SELECT msno, transaction_date AS last_transaction_date FROM ({subscriptions_sql.LATEST_TRANSACTION})
        SEMI JOIN members USING (msno) SEMI JOIN user_logs USING (msno)"""
    assert_same_table(
        streamed_df.select("msno", "last_transaction_date"),
        run_sql(messy, expected_members_sql),
    )
    batch = training.score_current_members(
        spark, source, scoring_day=date.min, model_path=f"{store.path}/churn_tree"
    )
    assert batch.select("churn_probability").distinct().count() > 1
    assert_same_table(
        streamed_df.join(batch, "msno", "left_semi").drop("last_transaction_date"),
        batch.drop("expire_date"),
    )
