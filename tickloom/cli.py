"""Command-line interface with one subcommand per public function in ``tickloom.commands``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from tickloom import commands
from tickloom.plans.marts import QualityGateError
from tickloom.queries.catalog import public_functions
from tickloom.session import build_session
from tickloom.settings import ForecastModel
from tickloom.sources.scratch import clearing_intermediates
from tickloom.streaming.runner import StreamRun

EXIT_CHECKS_FAILED = (
    3  # Exit code for failed data quality checks; 1 is a crash and 2 is a usage error
)

_LOCATIONS_HELP = (
    "A table is a folder, table:<name> in Spark's catalog, or jdbc:<url>#<table>?<option>=<value>. "
    "A topic is a folder, or kafka://<servers>/<topic>?<option>=<value>. "
    "Where --rejects is optional, it defaults to the folder 'skipped' in the checkpoint."
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "checkpoint" in options:
        options["run"] = StreamRun(
            options.pop("checkpoint"),
            options.pop("until_drained"),
            options.pop("every"),
        )
    if "debiased" in options:
        model_options = {
            "drop_first_residual": options.pop("debiased"),
            "by_likelihood": options.pop("likelihood"),
        }
        options["model"] = ForecastModel(**model_options)
    try:
        with clearing_intermediates():
            command(build_session(), **options)
    except QualityGateError as error:
        print(f"Quality checks failed: {error}", file=sys.stderr)
        return EXIT_CHECKS_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", epilog=_LOCATIONS_HELP)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, command in public_functions(commands).items():
        summary = command.__doc__
        _add_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        if parameter.annotation is StreamRun:
            parser.add_argument(
                "--checkpoint",
                required=True,
                help="folder for progress and state; reuse it to resume",
            )
            parser.add_argument(
                "--until-drained",
                action="store_true",
                help="end once the input is used up",
            )
            parser.add_argument(
                "--every",
                type=int,
                default=0,
                help="seconds from one micro-batch to the next",
            )
        elif parameter.annotation is ForecastModel:
            parser.add_argument(
                "--debiased",
                action="store_true",
                help="leave each window's first residual out",
            )
            parser.add_argument(
                "--likelihood",
                action="store_true",
                help="fit the linear model by maximum likelihood",
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
