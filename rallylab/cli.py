"""Command-line interface: ``python -m rallylab JOB DATA_DIR [options]``. A job's keyword arguments become options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from types import ModuleType

from rallylab.learning.forests import ForestSettings
from rallylab.plans import (
    datasets,
    events,
    health,
    ingest,
    league,
    matches,
    rallies,
    raw_files,
    streams,
    training,
)
from rallylab.session import build_session
from rallylab.sources.tables import publish

_FOREST_OPTIONS = (
    "trees",
    "max_depth",
    "seed",
    "max_bins",
    "shard_examples",
    "max_leaves",
    "max_examples",
)


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_jobs() -> dict[str, Callable]:
    """Return the jobs in :mod:`rallylab.plans` that run on a directory of tables, keyed by name."""
    return _discover_jobs(
        ingest, datasets, matches, events, rallies, league, health, training, streams
    )


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, ForestSettings):
        for setting in _FOREST_OPTIONS:
            _add_option(parser, setting, getattr(default, setting))
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    elif callable(default):
        parser.add_argument(
            flag, type=pkgutil.resolve_name, default=default, metavar="MODULE:CLASS"
        )
    elif default is None:
        parser.add_argument(flag, metavar="PATH")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rallylab", description="Run a job on a folder of tables or files."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="also publish the result as a Parquet table"
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run one of the jobs in ``offered``, which defaults to :func:`get_jobs` plus the raw-file jobs."""
    offered = offered or get_jobs() | _discover_jobs(raw_files)
    args = vars(_build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rallylab").setLevel(logging.INFO)

    job = offered[args["job"]]
    options = _get_job_options(job)
    for name, default in options.items():
        is_forest_settings = isinstance(default, ForestSettings)
        options[name] = (
            replace(default, **{key: args[key] for key in _FOREST_OPTIONS})
            if is_forest_settings
            else args[name]
        )

    result_df = job(build_session(), args["data_dir"], **options)
    if args["save"]:
        result_df = publish(result_df, args["save"])
    result_df.show(args["show"], truncate=False)
