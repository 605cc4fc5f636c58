"""Command-line interface for running jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waybill.catalog import discover_queries
from waybill.model import FACT_TABLES
from waybill.plans import corrections, runs
from waybill.plans.retention import delete_members
from waybill.plans.star import append_deliveries
from waybill.plans.warehouse import compare_table_versions
from waybill.quality.raw_files import file_shapes
from waybill.session import build_session
from waybill.sources.feeds import read_parquet
from waybill.sources.formats import write_files
from waybill.sources.store import Snapshot, TableStore
from waybill.sources.text_files import TextFiles, deterministic_splits

MAX_DISPLAY_ROWS = 50

# Maps each keyword parameter of a command to its CLI flag and argparse settings.
OPTIONS = {
    "file_format": (
        "--format",
        {"choices": ["parquet", "csv"], "help": "how to write the tables"},
    ),
    "formats": (
        "--timestamp-format",
        {"action": "append", "help": "a format to try; repeat for several"},
    ),
    "multi_line": (
        "--multi-line",
        {"action": "store_true", "help": "let quoted fields hold line breaks"},
    ),
    "allow_empty": (
        "--allow-empty",
        {"action": "store_true", "help": "go on even if no raw file is accepted"},
    ),
    "lookups": ("--lookups", {"help": "take the lookups from this folder or store"}),
    "old_staging": (
        "--old-staging",
        {"help": "the old star's staging, if it is stored elsewhere"},
    ),
    "new_staging": (
        "--new-staging",
        {"help": "the new star's staging, if it is stored elsewhere"},
    ),
    "run_id": (
        "--run-id",
        {"help": "reuse it to restart after the last finished stage"},
    ),
    "strict": ("--strict", {"action": "store_true", "help": "stop on a refused row"}),
    "title": ("--title", {"help": "the page title"}),
    "start_from": (
        "--start-from",
        {"help": "first rebuild the store from this table of order lines"},
    ),
    "output": ("--output", {"help": "where a query that stores tables keeps them"}),
    "save": (
        "--save",
        {
            "help": "write the whole result to this new folder instead of showing its head"
        },
    ),
    "stale": (
        "--stale",
        {"action": "store_true", "help": "list the folders that are no longer current"},
    ),
}


def append(spark: SparkSession, deliveries: str, star: str) -> Snapshot:
    """Append a Parquet table of incoming order lines to a stored star schema."""
    store = TableStore(spark, star)
    append_deliveries(read_parquet(spark, deliveries), store)
    return store.current()


def merge(
    spark: SparkSession,
    deliveries: str,
    store: str,
    *,
    start_from: str | None = None,
    formats: Sequence[str] = (),
) -> Snapshot:
    """Merge a Parquet table of incoming order lines into the current order items and restate monthly sales."""
    if formats and not start_from:
        raise SystemExit(
            "A store keeps the timestamp formats that it was started with; give them with --start-from"
        )
    item_store = TableStore(spark, store)
    if start_from:
        corrections.initialize_current_lines(
            read_parquet(spark, start_from), item_store, formats
        )
        corrections.initialize_monthly_sales(item_store)
    corrections.merge_deliveries(read_parquet(spark, deliveries), item_store)
    return item_store.current()


def delete(spark: SparkSession, warehouse: str, dimension: str, condition: str) -> None:
    """Delete dimension rows matching a SQL condition, cascade to their facts, and show a before/after comparison."""
    store = TableStore(spark, warehouse)
    before = store.current()
    delete_members(store, {dimension: expr(condition)})
    compare_table_versions(
        before, store.current(), [dimension, *(table.name for table in FACT_TABLES)]
    ).show()


def _save_or_show(
    result: DataFrame, save: str | None, file_format: str, truncate: int = 0
) -> None:
    if save:
        write_files(result, save, file_format)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=truncate)


def check(
    spark: SparkSession,
    raw: str,
    *,
    save: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Show or save a report on the header and line structure of raw files, with rejected files first."""
    with deterministic_splits(spark):
        files = TextFiles(spark, raw)
        # Spark's text reader silently strips the byte order mark, so has_bom is not meaningful here.
        report = file_shapes(
            files.lines().unionByName(files.unread(), allowMissingColumns=True)
        ).drop("has_bom")
        _save_or_show(report.orderBy("accepted", "file_name"), save, file_format)


def query(
    spark: SparkSession,
    name: str,
    folder: str,
    *,
    output: str | None = None,
    save: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a named query over a data folder."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise SystemExit(
            f"There is no query {name!r}; the command 'queries' lists them"
        )
    if output and "output" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{name} stores no tables; use --save to keep its result")
    result = query_fn(spark, folder, output) if output else query_fn(spark, folder)
    _save_or_show(result, save, file_format, truncate=40)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:31} {_get_doc_summary(query_fn)}")


def tables(spark: SparkSession, store: str, *, stale: bool = False) -> Snapshot | None:
    """List the folders that hold a store's current tables."""
    table_store = TableStore(spark, store)
    if not stale:
        return table_store.current()
    for folder in table_store.stale_folders():
        print(folder)
    return None


COMMANDS = {
    "refresh": runs.run_full_refresh,
    "extract": runs.run_extract,
    "transform": runs.run_transform,
    "export": runs.run_export,
    "remap": runs.run_remap,
    "load": runs.run_load,
    "dashboard": runs.run_dashboard,
    "orders-to-dashboard": runs.run_orders_to_dashboard,
    "append": append,
    "merge": merge,
    "delete": delete,
    "check": check,
    "query": query,
    "queries": queries,
    "tables": tables,
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positional arguments and those in ``OPTIONS`` to flags."""
    parser = argparse.ArgumentParser("waybill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in OPTIONS:
                flag, settings = OPTIONS[parameter.name]
                subparser.add_argument(
                    flag, dest=parameter.name, default=argparse.SUPPRESS, **settings
                )
            elif parameter.default is parameter.empty and parameter.name != "spark":
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if it returns a snapshot, print the folders of the current tables."""
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    snapshot = command() if command is queries else command(build_session(), **options)
    if snapshot:
        logging.getLogger("waybill").info(
            "%s is at version %d", snapshot.store.root.path, snapshot.version
        )
    for table in sorted(snapshot.tables) if snapshot else ():
        for folder in snapshot.folders(table):
            print(f"{table}\t{folder}")
