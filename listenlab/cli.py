"""Command-line interface. Each job is a subcommand whose keyword-only parameters are options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from listenlab.plans import (
    catalog,
    charts,
    enrichment,
    extra_features,
    full_run,
    history,
    labels,
    lookups,
    playlists,
    refresh,
    sound,
    streams,
    training,
)
from listenlab.session import build_session
from listenlab.sources.outputs import Workspace

type Job = Callable[..., DataFrame]

_JOB_MODULES = (
    full_run,
    refresh,
    history,
    labels,
    enrichment,
    extra_features,
    lookups,
    charts,
    sound,
    catalog,
    training,
    playlists,
    streams,
)


def jobs() -> dict[str, Job]:
    """Return the public ``listenlab.plans`` functions that take ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return a job's options and their defaults, flattening dataclasses to one option per field."""
    options = {}
    for name, default in (job.__kwdefaults__ or {}).items():
        options |= asdict(default) if is_dataclass(default) else {name: default}
    options.pop("output_dir", None)
    return options


def _build_job_kwargs(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments from flat options; the inverse of ``_get_job_options``."""
    return {
        name: (
            replace(default, **{field: options[field] for field in asdict(default)})
            if is_dataclass(default)
            else options[name]
        )
        for name, default in (job.__kwdefaults__ or {}).items()
    }


def _add_option(subparser: argparse.ArgumentParser, name: str, default: Any) -> None:
    match default:
        case bool():
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        case tuple():
            arg_kwargs = {"nargs": "*", "type": type(default[0]) if default else str}
        case int() | float():
            arg_kwargs = {"type": type(default)}
        case _:
            arg_kwargs = {"type": lambda text: text or None}
    flag = f"--{name.replace('_', '-')}"
    subparser.add_argument(
        flag, default=default, help="default: %(default)s", **arg_kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "listenlab", description="Listening analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output-dir",
            help="where to store the job's outputs and its result; without it the result is shown",
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to ``results/<job>`` or print the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listenlab").setLevel(logging.INFO)

    spark, job = build_session(), jobs()[args.job]
    result_df = job(spark, args.data_dir, **_build_job_kwargs(job, vars(args)))
    if args.output_dir:
        Workspace.open(spark, args.output_dir).publish(f"results/{args.job}", result_df)
    else:
        result_df.show(truncate=40)
