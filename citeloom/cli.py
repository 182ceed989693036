"""Command-line interface that runs any job or query as ``python -m citeloom NAME --option value``.

Options are generated from each command's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from citeloom.plans import (
    chains,
    corpus,
    dump,
    estimates,
    evaluation,
    history,
    imports,
    keywords,
    learning,
    network,
    upkeep,
)
from citeloom.session import build_session
from citeloom.sources import sinks
from citeloom.sources.tables import InputError
from citeloom.streaming import citations, reading, search
from citeloom.streaming import corpus as corpus_streams

_BATCH_MODULES = (
    dump,
    imports,
    corpus,
    network,
    keywords,
    history,
    chains,
    upkeep,
    evaluation,
    estimates,
    learning,
)
_STREAMING_MODULES = (corpus_streams, citations, reading, search)
_MODULES = (*_BATCH_MODULES, *_STREAMING_MODULES)

PREVIEW_ROWS = 20


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_command(function)
    }


def _is_command(function: Callable) -> bool:
    hints = typing.get_type_hints(function)
    return (
        not function.__name__.startswith("_")
        and "spark" in hints
        and hints["return"] is DataFrame
    )


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if hint is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=next(iter(typing.get_args(hint)), hint),
        nargs="*" if typing.get_origin(hint) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help="required" if required else "default: %(default)s",
    )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or query, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Paper recommendations on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        hints = typing.get_type_hints(function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        common = subparser.add_argument_group("options of every command")
        common.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet to FOLDER/" + name,
        )
        common.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        common.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a command. Query results are previewed by default unless they are saved."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    name, save_to, show, master = (
        options.pop(key) for key in ("command", "save_to", "show", "master")
    )
    if show is None and "data_dir" in options and not save_to:
        show = PREVIEW_ROWS
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("citeloom").setLevel(logging.INFO)
    try:
        result = discover_commands(modules)[name](build_session(master), **options)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if save_to:
        result = sinks.save_table(result, f"{save_to}/{name}")
    if show:
        result.show(show, truncate=60)
