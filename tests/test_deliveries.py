"""Tests for incremental merges: idempotency, recovery from interrupted writes and out-of-order files."""

from functools import partial
from itertools import permutations

import pytest

from lapsewatch.concurrency import run_concurrently
from lapsewatch.errors import InvalidInputError
from lapsewatch.operators.merges import POSITION_COLUMNS
from lapsewatch.plans import (
    deliveries,
    deliveries_sql,
    features_sql,
    ingest,
    ingest_sql,
)
from lapsewatch.plans.warehouse import Warehouse
from lapsewatch.sources import store as store_module
from lapsewatch.sources.schemas import FEEDS, LABELS, LOGS, MEMBERS
from lapsewatch.sources.scratch import create_small_dataframe
from lapsewatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_line_rows,
    make_log_row,
    run_sql,
    stop_while_writing,
    make_transaction_row,
    write_tables,
    write_text_files,
)


def get_delivery_paths(folder: str) -> dict[str, str]:
    return {feed.lines: f"{folder}/{feed.lines}.parquet" for feed in FEEDS}


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def test_interrupted_refresh_completes_on_rerun(spark, messy, output):
    store = Store(spark, output)
    with stop_while_writing("feature_table", after=1):
        deliveries.refresh_feature_table(spark, messy, output)
    assert_same_table(
        store.table("feature_table").read(), run_sql(messy, features_sql.FEATURE_TABLE)
    )

    refreshed_df = deliveries.refresh_feature_table(
        spark, get_delivery_paths(messy), output
    )
    assert_same_table(
        refreshed_df, run_sql(messy, deliveries_sql.REFRESHED_FEATURE_TABLE)
    )
    assert_same_table(
        store.table("quarantine").read(), run_sql(messy, ingest_sql.REJECTED_LINES)
    )


def test_replaying_old_member_file_does_not_overwrite_newer_records(
    spark, tmp_path, output
):
    existing_rows = [("a", 1, 20, "male", 7), ("b", 1, None, None, 7)]
    monday = write_tables(
        tmp_path / "1",
        members=existing_rows,
        member_lines=make_line_rows("1.csv", "h", "a,2,,,7", "b,1,,,7"),
    )
    tuesday = write_tables(
        tmp_path / "2",
        member_lines=make_line_rows("2.csv", "h", "a,3,,,7", "c,4,,,9", "c,5,,,9"),
    )
    with stop_while_writing("members", after=1):
        deliveries.upsert_members(spark, monday, output)
    assert_same_rows(
        Store(spark, output).table("members").read().drop(*POSITION_COLUMNS).collect(),
        existing_rows,
    )

    def run_upsert(source: str) -> dict:
        return {
            row.msno: (row.city, row.change)
            for row in deliveries.upsert_members(spark, source, output).collect()
        }

    assert run_upsert(monday) == {"a": (2, "updated"), "b": (1, "unchanged")}
    assert run_upsert(tuesday) == {
        "a": (3, "updated"),
        "b": (1, "unchanged"),
        "c": (5, "inserted"),
    }
    assert run_upsert(monday) == {
        "a": (3, "unchanged"),
        "b": (1, "unchanged"),
        "c": (5, "unchanged"),
    }


def test_out_of_order_log_files_are_counted_exactly_once(spark, tmp_path, output):
    monday = make_line_rows(
        "1.csv", "h", "a,20170301,1,1,1,1,1,1,10", "a,20170301,1,1,1,1,1,1,10"
    )
    tuesday = make_line_rows("2.csv", "h", "a,,,,,,,,", "b,20170302,1,1,1,1,1,1,-5")
    tuesday_source = write_tables(
        tmp_path / "1",
        user_logs=[make_log_row("a", "20170228", 100.0)],
        user_log_lines=tuesday,
    )
    combined_source = get_delivery_paths(
        write_tables(tmp_path / "2", user_log_lines=monday + tuesday)
    )
    deliveries.merge_usage_totals(spark, tuesday_source, output)
    with stop_while_writing("listening_totals"):
        deliveries.merge_usage_totals(spark, combined_source, output)
    for added_count in (2, 0):
        totals = deliveries.merge_usage_totals(spark, combined_source, output).collect()
        assert_same_rows(totals, [("a", 120.0, 4, added_count), ("b", -5.0, 1, 0)])


def test_feature_refresh_includes_late_transaction_merged_by_another_job(
    spark, tmp_path, output
):
    history = [
        make_transaction_row("a", "20170101", "20170131"),
        make_transaction_row("a", "20170302", "20170401"),
    ]
    late_line = "a,41,30,99,99,1,20170220,20170302,0"
    existing_line = "a,41,30,99,99,1,20170101,20170131,0"
    lines = make_line_rows("1.csv", "h", late_line, late_line, existing_line)
    initial_source = write_tables(tmp_path / "1", member_transactions=history)
    source = get_delivery_paths(write_tables(tmp_path / "2", transaction_lines=lines))
    assert (
        deliveries.refresh_interval_features(spark, initial_source, output)
        .first()
        .renewal_last
        == 60
    )

    for is_new in ([False, False, True], [False, False, False]):
        assert (
            sorted(
                row.is_new
                for row in deliveries.merge_transactions(
                    spark, source, output
                ).collect()
            )
            == is_new
        )
    member = deliveries.refresh_interval_features(
        spark, get_delivery_paths(initial_source), output
    ).first()
    assert (member.renewal_last, member.renewal_mean) == (10, 30)


def test_merge_keeps_latest_record_by_file_name_regardless_of_arrival_order(
    spark, empty
):
    def make_delivery(feed, day: int, *values):
        schema = f"file_name string, line_no bigint, {feed.history_schema}"
        return create_small_dataframe(
            spark,
            [(f"{day}.csv", 9 - day, msno, *values) for msno in "abc"[: 4 - day]],
            schema,
        )

    def merge_in_order(days: tuple[int, ...]) -> list:
        warehouse = Warehouse(spark, empty, None)
        for day in days:
            warehouse.merge_members(make_delivery(MEMBERS, day, day, None, None, None))
            warehouse.merge_labels(make_delivery(LABELS, day, day % 2))
        merged_df = warehouse.members.read().join(warehouse.labels.read(), "msno")
        return merged_df.select("msno", "city", "is_churn").collect()

    for merged_rows in run_concurrently(
        spark, [partial(merge_in_order, days) for days in permutations((1, 2, 3))]
    ):
        assert_same_rows(merged_rows, [("a", 3, 1), ("b", 2, 0), ("c", 1, 1)])


def test_duplicate_file_name_requires_identical_content(spark, tmp_path, empty, output):
    for day, seconds in {"monday": 10, "monday_again": 10, "tuesday": 20}.items():
        write_text_files(
            tmp_path / day,
            make_line_rows("logs.csv", "h", f"a,20170301,,,,,,,{seconds}"),
        )

    def make_source(day_glob: str) -> dict:
        return {
            LOGS.table: f"{empty}/{LOGS.table}.parquet",
            LOGS.lines: f"{tmp_path}/{day_glob}/logs.csv",
        }

    for day_glob, added_count in (("monday*", 1), ("monday_again", 0)):
        assert_same_rows(
            deliveries.merge_usage_totals(
                spark, make_source(day_glob), output
            ).collect(),
            [("a", 10.0, 1, added_count)],
        )
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(InvalidInputError, match="logs.csv"):
        deliveries.merge_usage_totals(spark, make_source("tuesday"), output)
    with pytest.raises(InvalidInputError, match="logs.csv"):
        ingest.ingest_user_logs(spark, make_source("*day"))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_compaction_does_not_trigger_full_refresh(spark, empty, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    warehouse = Warehouse(spark, empty, None)
    derive_calls = []
    source = warehouse.store.table("source")
    derived = warehouse.store.table("derived")

    def derive(members):
        derive_calls.append(members and [row.msno for row in members.collect()])
        return source.read() if members is None else members

    for msno in "abcd":
        source.upsert(create_small_dataframe(spark, [(msno,)], "msno string"), ["msno"])
        warehouse.refresh(derived, [source], derive)
    assert source.superseded_folders() and derive_calls == [None, ["b"], ["c"], ["d"]]
    warehouse.refresh(derived, [source], derive, made_with="another model")
    assert derive_calls[-1] is None and derived.read().count() == 4
