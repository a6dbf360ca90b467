"""Expose job functions as CLI subcommands, with options derived from their keyword-only parameters."""

import argparse
import inspect
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from furrow.session import build_session
from furrow.sources.tables import preview
from furrow.streaming.runner import StreamRun

Job = Callable[..., Any]


class CommandLine:
    """A CLI with one subcommand per job. `option_help` maps parameter names to help text."""

    def __init__(
        self,
        program: str,
        description: str,
        jobs: Iterable[Job],
        option_help: Mapping[str, str],
    ):
        parser = argparse.ArgumentParser(prog=program, description=description)
        parser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        parser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        parser.add_argument(
            "--show", action="store_true", help="preview the table that the job returns"
        )
        self._parser, self._meanings = parser, option_help
        self._commands = parser.add_subparsers(required=True, metavar="JOB")
        for job in jobs:
            self.add(job.__name__.replace("_", "-"), job)

    def add(self, name: str, job: Job) -> argparse.ArgumentParser:
        """Register a job as subcommand `name`, and return its parser so callers can add positional arguments."""
        description = inspect.getdoc(job)
        subparser = self._commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter, self._meanings.get(parameter.name, ""))
        return subparser

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Parse `argv`, which defaults to the process arguments, and run the selected job."""
        options = vars(self._parser.parse_args(argv))
        job, master, settings, show = (
            options.pop(name) for name in ("job", "master", "conf", "show")
        )
        if "run" in inspect.signature(job).parameters:
            options["run"] = StreamRun(
                **{
                    name: options.pop(name)
                    for name in inspect.signature(StreamRun).parameters
                }
            )
        result = job(
            build_session(master, dict(setting.split("=", 1) for setting in settings)),
            **options,
        )
        if show and isinstance(result, DataFrame):
            preview(result)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, expanding a `StreamRun` parameter into its fields."""
    parameters = []
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation is StreamRun:
            parameters += inspect.signature(StreamRun).parameters.values()
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parameters.append(parameter)
    return parameters


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    full_help = help_text + ("" if default is None else f" (default: {default})")
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, required=required, default=default, help=full_help, **type_kwargs
    )
