"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from orderloom.functions.dates import current_load_time
from orderloom.jobs import JOBS
from orderloom.session import build_session
from orderloom.sources.extracts import write_extract
from orderloom.streaming.runner import TriggerConfig

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, str | None: str}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    parameter_names = inspect.signature(function).parameters
    for parameter in _get_cli_parameters(function):
        annotation = parameter.annotation
        if annotation is TriggerConfig:
            _add_options(subparser, TriggerConfig)
            continue
        option = {
            "default": parameter.default,
            "type": _PARSERS.get(annotation, annotation),
        }
        if get_origin(annotation) is Sequence:
            option |= {
                "nargs": "+",
                "type": _PARSERS.get(get_args(annotation)[0], get_args(annotation)[0]),
            }
        elif get_origin(annotation) is Mapping:
            option |= {"nargs": "+", "type": _parse_key_value, "metavar": "KEY=VALUE"}
        if parameter.name == "run_time":
            option["default"] = current_load_time()
        # Jobs that write load timestamps modify the warehouse, so they need persistent storage.
        requires_storage = (
            parameter.name == "storage_dir" and "run_time" in parameter_names
        )
        if requires_storage or option["default"] is parameter.empty:
            option["required"] = True
        elif "nargs" not in option:
            option["help"] = "default: %(default)s"
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_kwargs(options: argparse.Namespace, function: Callable) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is TriggerConfig:
            return TriggerConfig(**_build_kwargs(options, TriggerConfig))
        value = getattr(options, parameter.name)
        return dict(value) if get_origin(parameter.annotation) is Mapping else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is previewed"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        result.show()
    elif options.format == "csv":
        write_extract(result, options.output)
    else:
        result.write.parquet(options.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and write or preview its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    job = JOBS[options.job]
    _output_result(job(build_session(), **_build_kwargs(options, job)), options)
