"""The command line: refresh a warehouse, check it, query it, run jobs or start a stream."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quartermill.models import jobs as models
from quartermill.plans import answers, inputs, silver
from quartermill.plans import jobs as plans
from quartermill.plans.dataset import read_expectation_metrics
from quartermill.plans.gold import Focus
from quartermill.plans.refresh import refresh, refresh_changed
from quartermill.quality import jobs as quality
from quartermill.reports import jobs as reports
from quartermill.revisions import jobs as revisions
from quartermill.revisions.incremental import BEST_YEARS, MERGED_OBSERVATIONS
from quartermill.revisions.latest import get_national_population
from quartermill.session import build_session
from quartermill.sources.warehouse import Warehouse
from quartermill.sourcing import jobs as sourcing
from quartermill.streaming import current, ingest, monitors
from quartermill.streaming.runner import StreamTarget, await_all, read_arrivals

log = logging.getLogger(__name__)

# A job is a public function of (spark, data_dir) in one of the packages' `jobs` modules.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, sourcing, quality, revisions, reports, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _label_from_warehouse(
    lines: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    national = get_national_population(current.POPULATION.read(target.warehouse))
    return ingest.label_observations(
        lines, target, silver.SERIES.read(target.warehouse), national
    )


# Each stream with the raw table whose files it reads.
STREAMS = {
    "downloads": ("downloads", ingest.split_downloads),
    "silver": ("observations", ingest.load_silver),
    "distinct-lines": ("observations", ingest.drop_replays),
    "labelled": ("observations", _label_from_warehouse),
    "latest": ("observations", current.upsert_observations),
    "best-year": ("observations", current.track_best_years),
    "violations": ("observations", monitors.count_violations),
    "alerts": ("observations", monitors.alert_on_revisions),
    "population": ("population_responses", current.upsert_population),
}


def _get_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | None:
    return (
        Warehouse(spark, options.warehouse, options.schema)
        if options.warehouse
        else None
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=100)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all bronze, silver and gold tables from a landing folder, or resume doing so."""
    focus = Focus(
        **{choice.name: getattr(options, choice.name) for choice in fields(Focus)}
    )
    rebuild = refresh_changed if options.only_changed else refresh
    report = rebuild(
        options.landing, _get_warehouse(spark, options), focus, options.merge_code_lists
    )
    _write_or_show(report, options)


def _parity(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare the gold tables with their twins; the exit status is 1 if any differ."""
    report = answers.parity_report(_get_warehouse(spark, options)).cache()
    _write_or_show(report, options)
    return 0 if report.filter("only_primary + only_twin > 0").isEmpty() else 1


def _expectations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the expectation counts that were recorded with the published tables."""
    _write_or_show(read_expectation_metrics(_get_warehouse(spark, options)), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the published tables."""
    warehouse = _get_warehouse(spark, options)
    for view in (
        MERGED_OBSERVATIONS,
        BEST_YEARS,
        current.OBSERVATIONS,
        current.POPULATION,
    ):
        if view.exists(warehouse):
            view.read(warehouse)
    _write_or_show(warehouse.sql(options.query), options)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the superseded and abandoned folders of a warehouse that nothing is writing to."""
    warehouse = _get_warehouse(spark, options)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_settings(job: Callable) -> dict[str, Any]:
    """The parameters of a job that `--set` can change, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        own.name: own.default
        for own in parameters
        if own.default not in (own.empty, None)
    }


def _parse_setting(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _parse_setting(default[0], piece) for piece in text.split(",") if piece
        )
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _execute_job(
    spark: SparkSession, name: str, options: argparse.Namespace, **settings: Any
) -> DataFrame:
    """Call a job with the targets that it takes, and publish its result if it does not itself."""
    job = JOBS[name]
    warehouse = _get_warehouse(spark, options)
    accepted = inspect.signature(job).parameters
    targets = {
        "warehouse": warehouse,
        "landing": options.landing,
        "export": options.export,
    }
    taken = {kind: target for kind, target in targets.items() if kind in accepted}
    result = job(spark, options.data_dir, **taken, **settings)
    if warehouse and "warehouse" not in accepted:
        return warehouse.publish(name, result, _get_job_summary(job))
    return result


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job over the raw tables of a data folder; with a warehouse, publish its result."""
    defaults = _get_job_settings(JOBS[options.job])
    settings = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise SystemExit(
                f"{options.job} has no setting {name!r}; it has {list(defaults)}"
            )
        try:
            settings[name] = _parse_setting(defaults[name], text)
        except ValueError as error:
            raise SystemExit(f"{name} cannot be {text!r}: {error}") from error
    _write_or_show(_execute_job(spark, options.job, options, **settings), options)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish several jobs' tables, resolving the revisions of the values only once for all."""
    with inputs.shared(spark, options.data_dir):
        for name in options.jobs:
            _execute_job(spark, name, options)
            log.info("finished %s", name)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that arrive in an inbox, resuming where the last run ended."""
    table, start = STREAMS[options.stream]
    arrivals = read_arrivals(spark, options.inbox, table, options.files_per_batch)
    await_all(
        start(arrivals, StreamTarget(_get_warehouse(spark, options), options.interval))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartermill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` knows.")

    def command(action: Callable, has_result: bool = True) -> argparse.ArgumentParser:
        own = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        own.set_defaults(action=action)
        own.add_argument(
            "--warehouse", required=action is not _run, help="folder of the tables"
        )
        own.add_argument(
            "--schema", default="quartermill", help="[catalog.]schema of the tables"
        )
        if has_result:
            own.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            own.add_argument(
                "--rows", type=int, default=50, help="else show this many rows"
            )
        return own

    rebuild = command(_refresh)
    rebuild.add_argument("landing", help="folder of the landed files")
    rebuild.add_argument(
        "--only-changed", action="store_true", help="keep up-to-date tables"
    )
    rebuild.add_argument(
        "--merge-code-lists", action="store_true", help="one name for each code"
    )
    for choice in fields(Focus):
        flag = f"--{choice.name.replace('_', '-')}"
        kind = type(choice.default or "")
        rebuild.add_argument(
            flag, type=kind, default=choice.default, help="aim of the gold tables"
        )
    command(_parity)
    command(_expectations)
    command(_sql).add_argument("query")
    command(_unused, has_result=False)
    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the `jobs` command")
    run.add_argument("data_dir", help="folder of the raw Parquet tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    publish = command(_publish, has_result=False)
    publish.add_argument("data_dir", help="folder of the raw Parquet tables")
    publish.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    for runs_jobs in (run, publish):
        runs_jobs.add_argument("--landing", help="folder for the jobs that land files")
        runs_jobs.add_argument("--export", help="folder for the jobs that export files")
    stream = command(_stream, has_result=False)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder in which Parquet files of raw rows arrive"
    )
    stream.add_argument(
        "--interval", help="keep running with a batch every, say, '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in JOBS.items():
            settings = "".join(f" [{setting}]" for setting in _get_job_settings(job))
            print(f"{name:32}{_get_job_summary(job)}{settings}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quartermill").setLevel(logging.INFO)
    try:
        return options.action(build_session(), options) or 0
    except (AnalysisException, FileNotFoundError) as error:
        # A wrong path, name or query; the stack would say nothing about it.
        raise SystemExit(str(error)) from error
