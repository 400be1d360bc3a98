"""Command-line interface. Each job is a subcommand with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from buyerscope.plans import (
    backtest,
    cleaning,
    diagnostics,
    exchange,
    exploration,
    features,
    maintenance,
    quality,
    scoring,
    segmentation,
    selection,
    updates,
)
from buyerscope.plans.inputs import STAGES, StoredStage
from buyerscope.session import build_session
from buyerscope.streaming import jobs as streaming_jobs

_MODULES = (
    exchange,
    cleaning,
    updates,
    quality,
    exploration,
    features,
    segmentation,
    selection,
    scoring,
    diagnostics,
    backtest,
    maintenance,
    streaming_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def _parse_json_or_text(argument: str) -> object:
    try:
        return json.loads(argument)
    except json.JSONDecodeError:
        return argument


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
        if parameter.annotation == "Input":
            help_text = (
                "read this stored table from the input folder instead of the raw tables"
            )
            subparser.add_argument("--start-from", choices=STAGES, help=help_text)
    elif default is None:
        subparser.add_argument(flag)
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag,
            type=_parse_json_or_text,
            default=default,
            help=f"default: {json.dumps(default)}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "buyerscope", description="Customer segmentation on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master; by default that of spark-submit"
    )
    parser.add_argument("--rows", type=int, default=50, help="result rows to print")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the input tables, run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, master, num_rows, output_dir = (
        options.pop(name) for name in ("job", "master", "rows", "save")
    )
    spark = build_session(master)
    if stage := options.pop("start_from", None):
        options["input_dir"] = StoredStage(options["input_dir"], stage)
    result_df = JOBS[job](spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    result_df.show(num_rows, truncate=False)
