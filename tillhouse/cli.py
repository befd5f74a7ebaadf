"""CLI entry point. Each command in `tillhouse.commands` is a subcommand, and its parameters are the options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tillhouse import __doc__ as summary
from tillhouse.commands import COMMANDS, Location, Output
from tillhouse.session import build_session
from tillhouse.sources import storage


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a check failed, otherwise 0."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillhouse {name}")
    command = COMMANDS[name]
    try:
        storage.require_no_overlap(
            spark,
            _get_provided_options(command, options, Output),
            _get_provided_options(command, options, Location),
        )
        return 1 if command(spark, **options) is False else 0
    except storage.OverlapError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=summary)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_command_parameters(command):
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                _flag_name(parameter),
                **default_kwargs,
                **_argparse_value_kwargs(parameter),
            )
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _flag_name(parameter: inspect.Parameter) -> str:
    return "--" + parameter.name.replace("_", "-")


def _unwrap_optional_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's type without `| None`."""
    return (get_args(parameter.annotation) or [parameter.annotation])[0]


def _argparse_value_kwargs(parameter: inspect.Parameter) -> dict:
    if get_origin(parameter.annotation) is Literal:
        return {"choices": get_args(parameter.annotation)}
    value_type = _unwrap_optional_type(parameter)
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "metavar": value_type.__name__.upper(),
    }


def _get_provided_options(
    command: Callable, options: Mapping[str, str], value_type: type
) -> dict[str, str]:
    """Return the options of type `value_type` that are not None, keyed by flag name."""
    return {
        _flag_name(parameter): options[parameter.name]
        for parameter in _get_command_parameters(command)
        if _unwrap_optional_type(parameter) is value_type
        and options[parameter.name] is not None
    }
