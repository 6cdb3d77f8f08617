"""Command-line interface: ``python -m tarn COMMAND LAKE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tarn.cli import batch, live, questions
from tarn.session import start_session
from tarn.sources.lake import Lake

COMMANDS = (*batch.COMMANDS, *live.COMMANDS, *questions.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command, using its docstring as the help text."""
    parser = argparse.ArgumentParser(prog="tarn", description="Run a job on a lake.")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        help_text = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.add_argument("lake", type=Lake, help="the lake's base folder")
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Job errors are logged and re-raised."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    args.command.execute(start_session(f"tarn {args.command.name}"), args)
    return 0
