"""Command-line interface: ``python -m tillwise COMMAND``, with one subcommand per job, stream and named query.

Each command's arguments are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.jobs import (
    customer_data,
    customer_models,
    forecasting,
    retraining,
    sales,
    store,
    targeting,
)
from tillwise.jobs.runs import JobResult, Run, StepFailed
from tillwise.plans import (
    accuracy_reports,
    campaign_reports,
    classifier_reports,
    customer_reports,
    customer_trials,
    experiment_reports,
    forecast_reports,
    forecast_trials,
    sales_reports,
)
from tillwise.session import build_session
from tillwise.streaming import customers as customer_streams
from tillwise.streaming import sales as sales_streams

# Modules to scan, by return type. Public functions that take ``spark`` first and return that type become commands.
_MODULES = {
    JobResult: (
        store,
        sales,
        forecasting,
        retraining,
        customer_data,
        customer_models,
        targeting,
    ),
    StreamingQuery: (sales_streams, customer_streams),
    DataFrame: (
        sales_reports,
        forecast_reports,
        accuracy_reports,
        customer_reports,
        experiment_reports,
        campaign_reports,
        classifier_reports,
        forecast_trials,
        customer_trials,
        store,
        sales_streams,
        customer_streams,
    ),
}


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[type, Sequence[ModuleType]] = _MODULES,
) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a failed step or invalid input."""
    args = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    command = args["command"]
    try:
        result = command(build_session(args["master"]), **_build_kwargs(command, args))
    except (StepFailed, ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, JobResult):
        print(json.dumps(result.report, indent=2))
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args["output"]:
        result.filter(args["where"]).write.parquet(args["output"])
    else:
        result.filter(args["where"]).show(args["show"], truncate=False)
    return 0


def build_parser(
    commands: Mapping[type, Sequence[ModuleType]] = _MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Sales forecasting and customer targeting."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for result_type, modules in commands.items():
        for command in (
            command
            for module in modules
            for command in _discover_commands(module, result_type)
        ):
            description = inspect.getdoc(command)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=description
            )
            subparser.set_defaults(command=command)
            for parameter in _get_cli_parameters(command):
                _add_parameter(subparser, parameter)
            if result_type is DataFrame:
                subparser.add_argument(
                    "--where",
                    default="true",
                    help="keep the rows that meet this SQL condition",
                )
                subparser.add_argument(
                    "--output", help="write all rows to this new Parquet folder"
                )
                subparser.add_argument(
                    "--show", type=int, default=20, help="otherwise, the rows to print"
                )
    return parser


def _discover_commands(module: ModuleType, result_type: type) -> list[Callable]:
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is result_type
        and next(iter(function.__annotations__)) == "spark"
    ]


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the parameters to expose on the CLI. Keyword-only ones take live session objects and are excluded."""
    parameters = list(inspect.signature(command).parameters.values())[1:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter to the parser. Required parameters are positional; dataclasses get one option per field."""
    name, default = parameter.name, parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=parameter.annotation)
    elif parameter.annotation == Run | None:
        parser.add_argument(
            "--run-id",
            dest=name,
            type=Run,
            help="repeating an id appends nothing twice",
        )
    elif is_dataclass(default):
        for field in fields(default):
            _add_option(
                parser, f"{name}_{field.name}", field.type, getattr(default, field.name)
            )
    else:
        _add_option(parser, name, parameter.annotation, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Mapping:
        option_kwargs = {"type": json.loads, "metavar": "JSON"}
    elif get_origin(annotation) is Sequence:
        option_kwargs = {"type": get_args(annotation)[0], "nargs": "*"}
    elif annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        option_kwargs = {"type": annotation}
    parser.add_argument(
        f"--{_to_kebab_case(name)}",
        default=default,
        help="default: %(default)s",
        **option_kwargs,
    )


def _build_kwargs(command: Callable, args: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default,
                **{
                    field.name: args[f"{name}_{field.name}"]
                    for field in fields(default)
                },
            )
        return args[name]

    return {
        parameter.name: resolve_value(parameter.name, parameter.default)
        for parameter in _get_cli_parameters(command)
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
