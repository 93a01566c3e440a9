"""The command line: load source files into a database, list the jobs, or run one."""

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import PySparkException

from reelstitch.functions.casts import ISO_FORMAT
from reelstitch.jobs import JOBS
from reelstitch.operators.records import NULL_RATIO_THRESHOLD
from reelstitch.plans.catalog.load import MOVIES, load_files
from reelstitch.session import build_session
from reelstitch.sources.jdbc import Database, DatabaseError


def _load_command(arguments: argparse.Namespace) -> None:
    options = (
        json.loads(arguments.jdbc_options.read_text()) if arguments.jdbc_options else {}
    )
    store = load_files(
        build_session(),
        arguments.scrape,
        arguments.metadata,
        arguments.ratings,
        Database(arguments.jdbc_url, options),
        arguments.output_dir,
        arguments.strict,
        arguments.json_lines,
        arguments.date_format,
        arguments.null_ratio,
    )
    n_rows = store.read(MOVIES).count()
    print(
        f"Loaded {n_rows} rows into {MOVIES.name}; the other tables are in {store.root}"
    )


def _list_command(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _run_command(arguments: argparse.Namespace) -> None:
    result = JOBS[arguments.job](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstitch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser(
        "load", help="replace the database table movies from source files"
    )
    load.add_argument("--scrape", required=True, help="JSON arrays of scraped pages")
    load.add_argument(
        "--metadata", required=True, help="headed CSV of the metadata export"
    )
    load.add_argument("--ratings", required=True, help="headed CSV of the ratings")
    load.add_argument(
        "--output-dir", required=True, help="folder for results and quarantined rows"
    )
    load.add_argument("--jdbc-url", required=True)
    load.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and so on"
    )
    load.add_argument(
        "--strict", action="store_true", help="stop at unconvertible metadata"
    )
    load.add_argument(
        "--json-lines", action="store_true", help="the scrape has one page per line"
    )
    load.add_argument(
        "--date-format", default=ISO_FORMAT, help="of the metadata, or: detect"
    )
    load.add_argument(
        "--null-ratio",
        type=float,
        default=NULL_RATIO_THRESHOLD,
        help="drops a scraped column",
    )
    load.set_defaults(action=_load_command)

    commands.add_parser("list", help="describe the jobs").set_defaults(
        action=_list_command
    )

    run = commands.add_parser("run", help="run one job on a folder of standard tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="new Parquet folder for the result; otherwise it is shown"
    )
    run.set_defaults(action=_run_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (DatabaseError, PySparkException, ValueError) as error:
        print(f"reelstitch: {error}", file=sys.stderr)
        return 1
    return 0
