"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tablewright.plans import (
    acquisition,
    charts,
    cleaning,
    deliveries,
    evaluation,
    features,
    imports,
    profiles,
    screening,
    segmentation,
    shaping,
    significance,
    studies,
    valuation,
)
from tablewright.session import build_session
from tablewright.sources.versions import VersionedFolder
from tablewright.streaming import column_profile, error_metrics, latest_sales, segments

JOB_MODULES = (
    *(
        imports,
        acquisition,
        deliveries,
        shaping,
        profiles,
        screening,
        cleaning,
        features,
    ),
    *(significance, valuation, studies, evaluation, segmentation, charts),
    *(latest_sales, column_profile, error_metrics, segments),
)
DESCRIPTION = "Prepare, profile, model and cluster tables."


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping from subcommand name to job function."""
    return {
        job.__name__.replace("_", "-"): job for module in modules for job in module.JOBS
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="tablewright", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        common = subparser.add_argument_group("result and session")
        common.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result here instead of showing it",
        )
        common.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the stored result",
        )
        common.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
        common.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        common.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    description: str = DESCRIPTION,
) -> None:
    """Run the selected job and show or save its result."""
    args = build_parser(modules, description).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = discover_jobs(modules)[args.job]
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.save:
        VersionedFolder(spark, args.save).write(result, file_format=args.format)
    else:
        result.show(args.show, truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        [param_type] = set(get_args(param_type)) - {NoneType}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return options | {"type": get_args(param_type)[0], "nargs": "+"}
    return options | {"type": param_type}
