"""Tests for stored tables and the shared scratch directory."""

from pathlib import Path
from unittest import mock

import pytest

from lapsewatch.sources import store as store_module
from lapsewatch.sources.inputs import Inputs
from lapsewatch.sources.schemas import LABELS
from lapsewatch.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
    create_small_dataframe,
)
from lapsewatch.sources.store import StoredTable
from tests.support import stop_while_writing


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "out put" / "totals"))


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_dataframe(
        spark, values.items(), "msno string, value int"
    ).coalesce(1)


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, StoredTable(table.spark, table.path).read().collect()))


def mock_session_without_shared_storage(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_table_without_committed_write_does_not_exist(table, rows):
    with stop_while_writing("totals"):
        table.replace(rows(a=1))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        Inputs(table.spark, {LABELS.table: table.path}).history(LABELS)


def test_replace_supersedes_previous_rows_without_deleting_files(table, rows):
    previous_df = table.replace(rows(a=1))
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.write_text("kept")
    table.replace(rows(b=2))
    assert read_sorted_rows(table) == [("b", 2)]
    assert previous_df.count() == 1 and unrelated_file.exists()
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "000001.full"
    ]


def test_read_returns_latest_committed_upsert_per_key(table, rows):
    table.replace(rows(a=1, b=1, c=1))
    table.upsert(rows(b=2, c=2, d=2), ["msno"])
    with stop_while_writing("totals"):
        table.upsert(rows(a=99), ["msno"])
    table.upsert(rows(c=None), ["msno"])
    assert read_sorted_rows(table) == [("a", 1), ("b", 2), ("c", None), ("d", 2)]


def test_append_is_idempotent_per_batch(table, rows):
    table.append(rows(a=1), batch=0)
    replayed_df = table.append(rows(a=2), batch=0)
    table.append(rows(a=3), batch=1)
    assert [tuple(row) for row in replayed_df.collect()] == [("a", 1)]
    assert read_sorted_rows(table) == [("a", 1), ("a", 3)]


def test_compaction_preserves_rows_and_applied_files(spark, table, rows, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    files = create_small_dataframe(
        spark, [(f"day_{day}.csv",) for day in range(4)], "file_name string"
    ).coalesce(1)
    for day in range(3):
        table.upsert(
            rows(a=day, **{f"m{day}": day}),
            ["msno"],
            files=files.filter(f"file_name = 'day_{day}.csv'"),
        )
    assert len(table.superseded_folders()) == 2
    assert read_sorted_rows(table) == [("a", 2), ("m0", 0), ("m1", 1), ("m2", 2)]
    assert [row.file_name for row in table.unapplied(files).collect()] == ["day_3.csv"]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in materialize(rows(a=1)).inputFiles())


def test_scratch_context_cleans_up_only_its_own_intermediate_results(
    spark, table, rows
):
    existing_df = materialize(rows(a=1))
    with short_lived_scratch(spark):
        intermediate_df = materialize(rows(b=2))
        table.replace(intermediate_df)
    assert not any(
        Path(path.removeprefix("file:")).parent.exists()
        for path in intermediate_df.inputFiles()
    )
    assert existing_df.count() == 1 and read_sorted_rows(table) == [("b", 2)]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session_without_shared_storage("yarn"))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_storage("local[2]")
    scratch_path = new_scratch_path(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path and scratch_path.startswith(
        checkpoint_dir
    )
