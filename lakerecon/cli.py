"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

import lakerecon
from lakerecon.jobs import (
    fetches,
    inventories,
    listings,
    ownership,
    recovery,
    runs,
    stewardship,
    storage,
    tables,
    tagging,
    timelines,
)
from lakerecon.session import build_session
from lakerecon.sources.outputs import watch_outputs
from lakerecon.sources.scratch import scratch_scope
from lakerecon.streaming import monitoring, notifications, registration, snapshots
from lakerecon.streaming.runner import Pace

logger = logging.getLogger(__name__)

# Exit code for a partial failure: the job finished, but had to leave some scopes unchanged.
EXIT_SCOPES_FAILED = 3

_STATEFUL_JOB_MODULES = [
    runs,
    recovery,
    snapshots,
    registration,
    notifications,
    monitoring,
]
_JOB_MODULES = [
    *_STATEFUL_JOB_MODULES,
    *(
        listings,
        tables,
        inventories,
        fetches,
        tagging,
        ownership,
        storage,
        timelines,
        stewardship,
    ),
]

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
}
_OPTION_HELP = {
    "output_dir": "folder for the tables that the job writes",
    "state_dir": "folder of the stored registry, tags, ownership and stream progress",
    "attempt": "which attempt_no of tag_outcomes answers this run's tag writes",
    "fresh_export": "take the landed registry and tags as newer than the stored ones",
    "since": "ISO time from which notifications were kept",
    "as_of": "ISO time at which tables are judged",
    "max_reading_hours": "age from which a phase reading is too old to go by",
    "catalog_name": "catalog that the statements address",
    "prefix": "key prefix under which table folders lie",
    "min_share": "share of a day's deliveries from which a table is listed",
    "max_chance": "how unlikely a silence must be to count as a stall",
    "tag_key": "tag that marks personal data",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="lakerecon", description=lakerecon.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input-dir", required=True, help="folder of the landed tables"
        )
        command.add_argument(
            "--result", help="new folder to save the result in; else it is shown"
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        command.add_argument(
            "--files-per-batch", type=int, help="most input files in one batch"
        )
        command.add_argument(
            "--poll-interval", help="keep running at this pace, e.g. '1 minute'"
        )
        return
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help=_OPTION_HELP[parameter.name],
        **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save or show its result, and return the exit code."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, result_dir, master = (options.pop(key) for key in ("job", "result", "master"))
    is_stateful = inspect.getmodule(JOBS[name]) in _STATEFUL_JOB_MODULES
    if is_stateful and not (options["state_dir"] or options.get("output_dir")):
        parser.error(f"{name} stores state for its next run, so it needs --state-dir")
    if "poll_interval" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_interval")
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakerecon").setLevel(logging.INFO)
    spark = build_session(f"lakerecon {name}", master)
    with scratch_scope(spark), watch_outputs() as outputs:
        result = JOBS[name](spark, **options)
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(truncate=60)
    return _get_exit_code(outputs)


def _get_exit_code(outputs: dict[str, DataFrame]) -> int:
    reports = outputs.keys() & {"failed_listings", "failed_fetches"}
    failures = {
        report: count
        for report in sorted(reports)
        if (count := outputs[report].count())
    }
    for report, count in failures.items():
        logger.error("%d scopes were left as they are; see %s", count, report)
    return EXIT_SCOPES_FAILED if failures else 0
