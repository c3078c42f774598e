"""Command-line interface: ``python -m churnloom JOB INPUT [options]``.

Each public function in the job modules is exposed as a subcommand, with its parameters as options.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType

from pyspark.sql import DataFrame

from churnloom.plans import (
    audits,
    column_rules,
    csv_jobs,
    csv_run,
    evaluation,
    extracts,
    feature_tables,
    forest_jobs,
    lasso_jobs,
    merges,
    normalization,
    profiles,
    scoring,
    side_tables,
    staged_run,
)
from churnloom.session import open_session
from churnloom.sources.csv_files import write_csv_shards
from churnloom.storage import files
from churnloom.streaming import payments as payment_streams
from churnloom.streaming import scoring as scoring_streams
from churnloom.streaming import usage as usage_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    staged_run,
    csv_run,
    scoring,
    feature_tables,
    side_tables,
    normalization,
    lasso_jobs,
    forest_jobs,
    evaluation,
    csv_jobs,
    merges,
    payment_streams,
    usage_streams,
    scoring_streams,
    audits,
    profiles,
    extracts,
    column_rules,
)


def get_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnloom", description="Run a churn job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.epilog = inspect.getdoc(inspect.getmodule(job))
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for param in _get_cli_parameters(job):
            if dataclasses.is_dataclass(param.annotation):
                group = subparser.add_argument_group(
                    param.annotation.__name__, inspect.getdoc(param.annotation)
                )
                for field in dataclasses.fields(param.annotation):
                    _add_argument(
                        group,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_argument(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--save-csv",
            metavar="FOLDER",
            help="write the result to a new folder of CSV shards",
        )
        output.add_argument(
            "--save-parquet",
            metavar="FOLDER",
            help="write the result to a new Parquet table",
        )
        output.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = build_parser(modules)
    args = vars(parser.parse_args(argv))
    job = get_jobs(modules)[args["job"]]
    spark = open_session(
        {
            key: value
            for key, _, value in (setting.partition("=") for setting in args["conf"])
        }
    )
    if (output_path := args["save_csv"] or args["save_parquet"]) and files.exists(
        spark, output_path
    ):
        parser.error(f"{output_path} exists already")

    def resolve_argument(param: inspect.Parameter) -> object:
        param_type = param.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        return args[param.name]

    result = job(spark, *map(resolve_argument, _get_cli_parameters(job)))
    if args["save_csv"]:
        write_csv_shards(result, output_path)
    elif args["save_parquet"]:
        result.write.parquet(output_path)
    else:
        result.show(args["show"], truncate=48)


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session and keyword-only ones, which take Python objects."""
    _, *params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is not param.KEYWORD_ONLY]


def _add_argument(parser, name: str, annotation, default) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
        return
    option = f"--{name.replace('_', '-')}"
    kwargs = {"default": default, "help": "(default: %(default)s)"}
    if annotation is bool:
        parser.add_argument(option, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        nargs = "*" if typing.get_origin(annotation) is Sequence else None
        parser.add_argument(
            option,
            type=_make_argument_converter(typing.get_args(annotation) or (annotation,)),
            nargs=nargs,
            **kwargs,
        )


def _make_argument_converter(arg_types: Sequence[type]) -> Callable[[str], object]:
    def option(text: str) -> object:
        if text == "none" and NoneType in arg_types:
            return None
        return date.fromisoformat(text) if arg_types[0] is date else arg_types[0](text)

    return option
