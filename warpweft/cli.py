"""Command-line interface. Run ``python -m warpweft COMMAND --help`` for usage."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import MISSING, fields
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from warpweft.frames import union_all
from warpweft.jobs.matrix_file import run_job
from warpweft.jobs.products import run_product_batch
from warpweft.jobs.settings import REQUIRED_FIT_SETTINGS, JobSettings
from warpweft.session import build_session
from warpweft.sources.matrix_text import read_entries


def _run_command(arguments: argparse.Namespace) -> None:
    file_config = (
        tomllib.loads(arguments.config.read_text()) if arguments.config else {}
    )
    cli_overrides = {
        setting.name: getattr(arguments, setting.name)
        for setting in fields(JobSettings)
    }
    settings = JobSettings.from_mapping(
        file_config
        | {key: value for key, value in cli_overrides.items() if value is not None}
    )
    run_job(build_session(), settings)


def _multiply_command(arguments: argparse.Namespace) -> None:
    spark = build_session()
    shape = (arguments.n_rows, arguments.n_cols)
    widths = {path: int(width) for path, width in arguments.operand}
    entries_by_path = {
        path: read_entries(spark, path, (arguments.n_cols, width))
        for path, width in widths.items()
    }
    operands = union_all(
        entries.withColumn("operand", lit(path))
        for path, entries in entries_by_path.items()
    )
    row_limits = {"all": arguments.n_rows} | {
        f"first_{n}": n for n in arguments.first_rows
    }
    run_product_batch(
        spark,
        arguments.input_path,
        shape,
        operands,
        widths,
        row_limits,
        arguments.results_path,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="warpweft", description="Jobs on matrices stored as i,j,value text."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="co-cluster a matrix, or export its modularity matrix"
    )
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument(
        "--config",
        type=Path,
        help="TOML file with any of the settings below; flags override it",
    )
    for setting in fields(JobSettings):
        arg_type = setting.metadata["type"]
        default = setting.default
        arg_options = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        help_suffix = {MISSING: " (required)", None: "", "": ""}.get(
            default, f" (default: {default})"
        )
        help_suffix += " (required for a fit)" * (setting.name in REQUIRED_FIT_SETTINGS)
        run_parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            help=setting.metadata["help"] + help_suffix,
            **arg_options,
        )

    multiply_parser = subparsers.add_parser(
        "multiply", help="multiply a tall matrix by several narrow ones"
    )
    multiply_parser.set_defaults(command=_multiply_command)
    multiply_parser.add_argument("--input-path", required=True)
    multiply_parser.add_argument("--n-rows", type=int, required=True)
    multiply_parser.add_argument("--n-cols", type=int, required=True)
    multiply_parser.add_argument(
        "--operand", nargs=2, metavar=("PATH", "WIDTH"), action="append", required=True
    )
    multiply_parser.add_argument(
        "--first-rows",
        type=int,
        action="append",
        default=[],
        help="also multiply this many rows",
    )
    multiply_parser.add_argument("--results-path", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("warpweft").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
