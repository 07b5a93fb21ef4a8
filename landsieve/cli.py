"""The command line: run, inspect and roll back a yearly cleaning, or run one ready-made query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landsieve import queries
from landsieve.config import Columns, Rules, Tables
from landsieve.plans import backup
from landsieve.plans.cleaning import Job, clean_year, get_journal
from landsieve.runtime import start_session
from landsieve.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("landsieve").setLevel(logging.INFO)
    arguments.command(arguments)


def read_job(path: str) -> Job:
    """A job from a TOML file. Its keys are the fields of ``Job``, with sections for rules, columns and tables."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    sections = {"rules": Rules, "columns": Columns, "tables": Tables}
    return Job(
        **settings
        | {
            name: section(**settings.get(name, {}))
            for name, section in sections.items()
        }
    )


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``landsieve.queries`` by name."""
    found = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: value
        for module in (importlib.import_module(entry.name) for entry in found)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def _clean(arguments: argparse.Namespace) -> None:
    """Run a yearly cleaning, or the rest of one that stopped."""
    job = read_job(arguments.job)
    outcome = clean_year(start_session(), job, arguments.dry_run, arguments.stop_after)
    if arguments.dry_run:
        outcome.preview.orderBy("target", "class_name").show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        print(f"plan: {outcome.plan_file}")
    print(f"ran: {', '.join(outcome.ran) or 'nothing'}")
    print(f"pending: {', '.join(outcome.pending) or 'nothing'}")
    print(f"elapsed: {outcome.elapsed}")


def _status(arguments: argparse.Namespace) -> None:
    """Show the log of a cleaning."""
    for entry in get_journal(start_session(), read_job(arguments.job)).entries():
        error = entry.get("error", "").partition("\n")[0]
        print(
            f"{entry['at']}  {entry['outcome']:4}  {entry['seconds']:8.1f} s  {entry['stage']}  {error}".rstrip()
        )


def _restore(arguments: argparse.Namespace) -> None:
    """Roll the tables that a cleaning deleted from back to a backup."""
    restored = backup.restore(
        Warehouse(start_session(), read_job(arguments.job).warehouse), arguments.backup
    )
    print(f"restored: {', '.join(restored)}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    rows = get_builtin_queries()[arguments.name](start_session(), arguments.folder)
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(MAX_DISPLAY_ROWS)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("landsieve", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    clean, status, restore, query, _ = map(
        add, (_clean, _status, _restore, _query, _queries)
    )
    for command in (clean, status, restore):
        command.add_argument("job", help="a TOML file that describes the cleaning")
    clean.add_argument(
        "--dry-run",
        action="store_true",
        help="count what would move, and change no table",
    )
    clean.add_argument(
        "--stop-after",
        metavar="STAGE",
        help="stop after this stage; the next call goes on from there",
    )
    restore.add_argument(
        "--backup", help="the name of the backup; by default the newest"
    )
    query.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    query.add_argument("folder", help="the folder that holds <table>.parquet")
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser
