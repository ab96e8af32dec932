"""Run any job from the command line. A job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from marketloom.catalog import JOBS
from marketloom.cleaning import CleanTables
from marketloom.session import build_session
from marketloom.sources.stored import StoredTable

# Option parsers keyed by parameter annotation. Other non-boolean parameters are available only from Python.
_OPTION_TYPES = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many result rows to print",
    )
    _, source_param, *options = inspect.signature(job).parameters.values()
    if source_param.name == "source":
        parser.add_argument(
            "--stored",
            action="store_true",
            help="data_dir holds stored clean tables, not staging",
        )
    if all(option.name != "output_dir" for option in options):
        parser.add_argument(
            "--output-dir",
            dest="store_in",
            metavar="OUTPUT_DIR",
            help="store the result there",
        )
    for option in options:
        flag = "--" + option.name.replace("_", "-")
        type_name = option.annotation.removesuffix(" | None")
        if type_name == "bool":
            parser.add_argument(flag, action="store_true")
        elif type_name in _OPTION_TYPES:
            help_text = None if option.default is None else "default: %(default)s"
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[type_name],
                default=option.default,
                help=help_text,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Marketing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, master, data_dir, num_rows = (
        options.pop(key) for key in ("job", "master", "data_dir", "show")
    )
    use_stored = options.pop("stored", False)
    output_dir = options.pop("store_in", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)

    spark = build_session(master)
    try:
        result_df = JOBS[name](
            spark,
            CleanTables.from_stored(spark, data_dir) if use_stored else data_dir,
            **options,
        )
    except (ValueError, FileNotFoundError) as exc:
        raise SystemExit(f"marketloom {name}: {exc}") from exc
    if output_dir:
        result_df = StoredTable(spark, output_dir, name).replace(result_df).read()
    result_df.show(num_rows, truncate=False)
