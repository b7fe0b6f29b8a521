"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans import (
    deliveries,
    features,
    ingest,
    listening,
    profiles,
    signals,
    subscriptions,
    training,
)
from lapsewatch.sources.inputs import (
    STORED_FEATURES,
    locate_input,
    locate_stored_features,
)
from lapsewatch.sources.schemas import FEEDS, LOGS
from lapsewatch.sources.scratch import short_lived_scratch
from lapsewatch.sources.store import Store
from lapsewatch.streaming import listening as live_listening
from lapsewatch.streaming import subscriptions as live_subscriptions

_JOB_MODULES = (
    ingest,
    deliveries,
    profiles,
    subscriptions,
    listening,
    features,
    signals,
    training,
    live_listening,
    live_subscriptions,
)
_INPUT_NAMES = [name for feed in FEEDS for name in (feed.table, feed.lines)]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the job modules' public functions whose first parameters are `spark` and `source`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. Save the result if requested or if the job writes no tables itself."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    job = discover_jobs()[job_name]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"lapsewatch {job_name}").getOrCreate()
    paths = {
        table: options.pop(table) or (data_dir and locate_input(spark, data_dir, table))
        for table in _INPUT_NAMES
    }
    fallback_features_path = (
        data_dir and not paths[LOGS.table] and locate_stored_features(spark, data_dir)
    )
    paths[STORED_FEATURES] = options.pop(STORED_FEATURES) or fallback_features_path
    source = {table: path for table, path in paths.items() if path}
    keep_result = options.pop("keep_result")
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    with short_lived_scratch(spark):
        result_df = job(spark, source, **options)
        if keep_result or "output_dir" not in options:
            result_df = Store(spark, output_dir).publish(
                f"results/{job_name}", result_df
            )
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job keeps its tables",
    )
    common.add_argument(
        "--keep-result",
        action="store_true",
        help="always store the returned rows as results/JOB",
    )
    inputs = common.add_argument_group(
        "inputs", "Each is looked for in the data folder unless its path is given."
    )
    inputs.add_argument("--data", metavar="FOLDER")
    for table in (*_INPUT_NAMES, STORED_FEATURES):
        inputs.add_argument(_format_flag(table), metavar="PATH")

    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Subscription churn analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output_dir"):
                _add_option(command, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        parser.add_argument(_format_flag(parameter.name), action="store_true")
    else:
        converter = date.fromisoformat if param_type is date else param_type
        parser.add_argument(
            _format_flag(parameter.name),
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
