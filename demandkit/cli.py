"""Weekly demand diagnostics and forecasting on Spark."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from demandkit.operators.features import TRAIN_PERCENT
from demandkit.plans.catalog import discover_jobs
from demandkit.plans.full_run import demand_run_from_files
from demandkit.session import build_session
from demandkit.sources.runs import Run


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line error message on invalid arguments or inputs."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: {str(exc).splitlines()[0]}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_pipeline)
    for feed in ("sales", "promos", "seasons"):
        run_parser.add_argument(
            f"--{feed}", required=True, help="CSV file, folder or pattern"
        )
    run_parser.add_argument("--output", required=True, help="folder for the results")
    run_parser.add_argument("--train-percent", type=float, default=TRAIN_PERCENT)
    run_parser.add_argument(
        "--feature",
        action="extend",
        nargs="*",
        metavar="FEED:HEADER",
        help="further columns for the models; by default all that are numeric",
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the list command"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder of Parquet input tables"
    )
    job_parser.add_argument("--output", required=True, help="folder for the results")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    show_parser = add_command("show", _show_table)
    show_parser.add_argument("job")
    show_parser.add_argument("table", nargs="?", help="leave out to list the tables")
    show_parser.add_argument(
        "--output", required=True, help="folder that holds the results"
    )
    show_parser.add_argument("--sku", help="show only this SKU's rows")
    show_parser.add_argument("--rows", type=int, default=20)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _run_pipeline(arguments: argparse.Namespace) -> None:
    """Turn three CSV feeds into every SKU's diagnostics and forecasts."""
    spark = build_session()
    feed_paths = (arguments.sales, arguments.promos, arguments.seasons)
    settings = (arguments.output, arguments.train_percent, arguments.feature)
    demand_run_from_files(spark, *feed_paths, *settings)
    _print_tables(Run.latest(spark, arguments.output, "demand_run"))


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job on Parquet tables."""
    job = discover_jobs()[arguments.name]
    settings = dict(map(_parse_setting, arguments.set))
    parameters = list(inspect.signature(job).parameters)[2:]
    allowed_params = [name for name in parameters if name != "output_dir"]
    if unknown_params := sorted(settings.keys() - allowed_params):
        raise ValueError(
            f"{arguments.name} takes {allowed_params}, not {unknown_params}"
        )
    spark = build_session()
    if "output_dir" in parameters:
        result_df = job(spark, arguments.data, arguments.output, **settings)
    else:
        with Run.start(spark, arguments.output, arguments.name) as run:
            result_df = run.write("result", job(spark, arguments.data, **settings))
    result_df.show(truncate=False)


def _show_table(arguments: argparse.Namespace) -> None:
    """Print a table of a batch job's latest run."""
    run = Run.latest(build_session(), arguments.output, arguments.job)
    if arguments.table is None:
        _print_tables(run)
    elif arguments.table in run.tables:
        run.read(arguments.table, arguments.sku).show(arguments.rows, truncate=False)
    else:
        raise ValueError(f"{arguments.job} has the tables {sorted(run.tables)}")


def _print_tables(run: Run) -> None:
    for name in sorted(run.tables):
        print(f"{name:20} {run.read(name).count():>12} rows  {run.path(name)}")


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
