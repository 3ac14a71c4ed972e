"""Command-line entry point: `trawline JOB --input FOLDER --output FOLDER`."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trawline.cluster.scratch import temporary_tables
from trawline.jobs import discover_jobs
from trawline.session import session_builder
from trawline.settings import DEFAULTS, Settings
from trawline.sources.inputs import Source, TextFiles
from trawline.sources.jdbc import JdbcTable
from trawline.sources.outputs import Output

_TEXT_PREFIX = "text:"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        settings = _settings(args, jobs[args.job])
        databases = {
            name: JdbcTable(**spec) for name, spec in _read_toml(args.databases).items()
        }
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    staging = databases.pop("staging", None)
    if not args.output and not (staging and args.job == "stage_frontier_changes"):
        parser.error("--output is required")
    tables = {name: _parse_location(path) for name, path in args.table} | databases
    source = Source(args.input, tables, dict(args.feed), checked=True)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trawline").setLevel(logging.INFO)
    spark = session_builder().config(map=dict(args.spark)).getOrCreate()
    run_job(spark, jobs[args.job], source, args.output, settings, staging)


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: Source,
    output: str | None,
    settings: Settings,
    staging: JdbcTable | None = None,
) -> None:
    """Run a job. If it has no `output` parameter, publish its result under the job's name."""
    job_params = inspect.signature(job).parameters
    kwargs = {"output": output, "settings": settings, "staging": staging}
    with temporary_tables(spark):
        result_df = job(
            spark, source, **{k: v for k, v in kwargs.items() if k in job_params}
        )
        if "output" not in job_params:
            Output(spark, output).table(job.__name__).publish(result_df)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--input", metavar="FOLDER", help="the folder of the input tables"
    )
    options.add_argument(
        "--output", metavar="FOLDER", help="the folder for the output tables"
    )
    options.add_argument(
        "--as-of", metavar="TIME", help="ISO time with a zone; the default is now"
    )
    options.add_argument(
        "--run-id", metavar="ID", help="a run with this id is never done twice"
    )
    options.add_argument("--settings", metavar="FILE", help="a TOML file of settings")
    options.add_argument(
        "--databases",
        metavar="FILE",
        help="a TOML file with a section for each JDBC table, and for `staging`",
    )
    repeatable_flags = {
        "--set": ("GROUP.NAME=VALUE", "change one setting; the value may be JSON"),
        "--table": (
            "NAME=PATH",
            f"read a table from elsewhere; {_TEXT_PREFIX}PATH for lines",
        ),
        "--feed": (
            "NAME=FOLDER",
            "stream a table from a folder in which Parquet files arrive",
        ),
        "--spark": (
            "NAME=VALUE",
            "a Spark setting, which overrides the recommended one",
        ),
    }
    for flag, (metavar, help_text) in repeatable_flags.items():
        options.add_argument(
            flag,
            metavar=metavar,
            help=help_text,
            type=_pair,
            action="append",
            default=[],
        )

    parser = argparse.ArgumentParser(prog="trawline")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[options],
            help=description.splitlines()[0],
            description=description,
        )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_location(path: str) -> str | TextFiles:
    return (
        TextFiles(path.removeprefix(_TEXT_PREFIX))
        if path.startswith(_TEXT_PREFIX)
        else path
    )


def _read_toml(path: str | None) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def _settings(args: argparse.Namespace, job: Callable) -> Settings:
    """Return the job's default settings, overridden by the settings file and then by CLI flags."""
    defaults = getattr(
        inspect.signature(job).parameters.get("settings"), "default", DEFAULTS
    )
    settings = defaults.updated({"as_of": datetime.now(UTC)}).updated(
        _read_toml(args.settings)
    )
    for dotted_key, raw_value in args.set:
        try:
            override = json.loads(raw_value)
        except ValueError:
            override = raw_value
        for name in reversed(dotted_key.split(".")):
            override = {name: override}
        settings = settings.updated(override)
    flags = {"as_of": args.as_of, "run_id": args.run_id}
    return settings.updated({name: value for name, value in flags.items() if value})
