"""Tests for the command-line interface."""

import logging
from datetime import date
from pathlib import Path

import pytest

from lapsewatch import cli
from lapsewatch.sources.store import Store
from tests.support import make_transaction_row, write_tables


@pytest.fixture
def source(spark, tmp_path):
    rows = [
        make_transaction_row("a", "20170101", "20170131"),
        make_transaction_row("b", "20170210", "20170310"),
    ]
    yield write_tables(tmp_path / "in", member_transactions=rows)
    logging.getLogger("lapsewatch").setLevel(logging.NOTSET)


def test_options_are_passed_to_job(spark, source, tmp_path):
    output_dir = str(tmp_path / "out")
    options = ["--as-of", "2017-01-15", "--grace-days", "5"]
    cli.main(
        ["derive_churn_labels", "--data", source, "--output", output_dir, *options]
    )
    assert Store(spark, output_dir).table("derived_labels").read().collect() == [
        ("a", date(2017, 1, 31), 1)
    ]


def test_saves_and_prints_result_when_job_writes_no_tables(
    spark, source, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")
    transactions_path = f"{source}/member_transactions.parquet"
    cli.main(
        [
            "current_subscription",
            "--member-transactions",
            transactions_path,
            "--output",
            output_dir,
        ]
    )
    assert (
        Store(spark, output_dir).table("results/current_subscription").read().count()
        == 2
    )
    assert "2017-03-10" in capsys.readouterr().out


def test_job_cleans_up_intermediate_tables(spark, source, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    cli.main(
        ["quarantine_bad_lines", "--data", source, "--output", str(tmp_path / "out")]
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_reports_are_logged(source, tmp_path, caplog):
    cli.main(
        ["data_profile_report", "--data", source, "--output", str(tmp_path / "out")]
    )
    assert (
        "data_profile: {'metric': 'transaction_rows', 'value': 2.0}" in caplog.messages
    )


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert "churn_training_run" in cli.discover_jobs()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"| `{name}` |" not in readme
    ] == []
