"""Command-line interface with one subcommand per job and one flag per job argument."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import SparkSession

from scenebook import catalog
from scenebook.session import build_session

PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if isinstance(kind, UnionType):
        kind = typing.get_args(kind)[0]
    if kind is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is tuple:
        item_types = typing.get_args(kind)
        options = {
            "type": item_types[0],
            "nargs": "+" if ... in item_types else len(item_types),
        }
    else:
        options = {"type": PARSERS.get(kind, kind)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **options,
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scenebook", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or catalog.jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_flag(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        fields = {
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(parameter.default)
        }
        return dataclasses.replace(parameter.default, **fields)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] | None = None,
) -> None:
    args = build_parser(jobs).parse_args(argv)
    result_df = args.job(
        spark or build_session(), args.data_dir, **get_job_arguments(args)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
