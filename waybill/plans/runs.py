"""End-to-end pipelines that take input and output paths, for use by a scheduler or the CLI.

A run executes its stages in order and stops at the first failure. Pass a run id, such as the
run date, to make it resumable: a retry with the same id starts after the last completed stage.

``raw`` is a folder of semicolon-delimited files, or a ``.parquet`` table of their unparsed lines or
fields. The other paths are table stores and may all be the same. ``multi_line`` allows line breaks
in quoted fields. If no raw file is accepted, the run fails without overwriting existing data,
unless ``allow_empty`` is set.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from waybill.functions.parsing import TIMESTAMP_FORMATS
from waybill.model import DATED_TABLES, LOOKUP_TABLES, WAREHOUSE_TABLES, Table
from waybill.plans.key_map import KEY_MAP, RefreshOutput, key_map
from waybill.plans.loading import load_warehouse
from waybill.plans.publishing import publish_dashboard
from waybill.plans.staging import extract, extract_files, replace_staging
from waybill.plans.star import build_star, export_star
from waybill.plans.warehouse import build_warehouse
from waybill.reports.dashboard import PAGE_TITLE
from waybill.sources.exports import ParsedExport
from waybill.sources.feeds import read_parquet
from waybill.sources.load_files import find_load_files
from waybill.sources.quoted_lines import join_quoted_lines
from waybill.sources.scratch import materialize_to_parquet
from waybill.sources.staging_csv import read_staging_csv
from waybill.sources.store import Snapshot, TableStore, open_store
from waybill.sources.text_files import deterministic_splits

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    name: str
    output: TableStore
    write: Callable[[TableStore], None]


def _run_stages(*stages: _Stage, run_id: str | None = None) -> Snapshot:
    """Run from the first incomplete stage. The run id is committed with a stage's output and marks it complete."""
    resuming = run_id is not None
    for stage in stages:
        run_id_key = f"{stage.name}.run_id"
        resuming = resuming and stage.output.current().notes.get(run_id_key) == run_id
        if resuming:
            log.info("Stage %s has already finished", stage.name)
        else:
            log.info("Running stage %s", stage.name)
            stage.write(stage.output.noting(run_id_key, run_id))
    return stages[-1].output.current()


def _build_extract_stage(
    raw: str,
    staging: TableStore,
    formats: Sequence[str],
    multi_line: bool,
    allow_empty: bool,
) -> _Stage:
    def write(store: TableStore) -> None:
        if not str(raw).rstrip("/").endswith(".parquet"):
            with deterministic_splits(store.spark):
                extract_files(
                    ParsedExport.from_folder(store.spark, raw, multi_line=multi_line),
                    store,
                    formats,
                    allow_empty,
                )
        elif "line_text" in (raw_df := read_parquet(store.spark, raw)).columns:
            lines = (
                materialize_to_parquet(join_quoted_lines(raw_df))
                if multi_line
                else raw_df
            )
            extract_files(ParsedExport(lines), store, formats, allow_empty)
        else:
            extract(raw_df, store, formats)

    return _Stage("extract", staging, write)


def run_extract(
    spark: SparkSession,
    raw: str,
    staging: str,
    *,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    multi_line: bool = False,
    allow_empty: bool = False,
    file_format: str = "parquet",
) -> Snapshot:
    """Stage the raw orders as Parquet or CSV."""
    return _run_stages(
        _build_extract_stage(
            raw,
            TableStore(spark, staging, file_format),
            formats,
            multi_line,
            allow_empty,
        )
    )


def run_transform(
    spark: SparkSession,
    staging: str,
    star: str,
    *,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    file_format: str = "parquet",
) -> Snapshot:
    """Rebuild the star schema from a stored staging table, or from a plain staging CSV file or folder."""
    staging_store = TableStore(spark, staging)
    if not staging_store.current().version:
        staging_store = open_store(spark)
        with deterministic_splits(spark):
            replace_staging(
                read_staging_csv(spark, staging, formats), staging_store, formats
            )
    return _run_stages(
        _Stage(
            "star",
            TableStore(spark, star, file_format),
            partial(build_star, staging_store),
        )
    )


def run_full_refresh(
    spark: SparkSession,
    raw: str,
    staging: str,
    star: str,
    *,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    multi_line: bool = False,
    allow_empty: bool = False,
    file_format: str = "parquet",
    run_id: str | None = None,
) -> Snapshot:
    """Run the daily job: stage the raw orders, then rebuild the star schema as Parquet or CSV."""
    staging_store = TableStore(spark, staging)
    return _run_stages(
        _build_extract_stage(raw, staging_store, formats, multi_line, allow_empty),
        _Stage(
            "star",
            TableStore(spark, star, file_format),
            partial(build_star, staging_store),
        ),
        run_id=run_id,
    )


def run_export(
    spark: SparkSession, star: str, folder: str, *, file_format: str = "parquet"
) -> None:
    """Export the current star schema to a new folder as eight plain tables for other tools."""
    export_star(TableStore(spark, star).current(), folder, file_format)


def run_remap(
    spark: SparkSession,
    old_star: str,
    new_star: str,
    key_store: str,
    *,
    old_staging: str | None = None,
    new_staging: str | None = None,
) -> Snapshot:
    """Write the mapping between the dimension keys of two refreshes.

    Each staging path defaults to its star schema's path. Append ``@<number>`` to a path to read an earlier version.
    """

    def open_snapshot(location: str) -> Snapshot:
        root, version = re.fullmatch(r"(.*?)(?:@(\d+))?", str(location)).groups()
        return Snapshot(TableStore(spark, root), version and int(version))

    old = RefreshOutput(open_snapshot(old_star), open_snapshot(old_staging or old_star))
    new = RefreshOutput(open_snapshot(new_star), open_snapshot(new_staging or new_star))
    store = TableStore(spark, key_store)
    store.replace({KEY_MAP: key_map(old, new)})
    return store.current()


def run_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    lookups: str | None = None,
    strict: bool = False,
) -> Snapshot:
    """Populate empty warehouse tables from the load files in the ``source`` folder.

    Fails if an empty date or fact table has no load file. Lookup tables are optional; set ``lookups`` to read
    them from another folder or from the store written by a lookup merge.
    """
    store = TableStore(spark, warehouse)
    snapshot = store.current()
    empty_tables = [table for table in tables if not snapshot.has_rows(table.name)]
    files = find_load_files(spark, source, empty_tables)
    if lookups:
        files |= find_load_files(
            spark, lookups, [table for table in empty_tables if table in LOOKUP_TABLES]
        )
    if missing := [
        table.name
        for table in empty_tables
        if table in DATED_TABLES and table not in files
    ]:
        raise FileNotFoundError(f"{source} has no load file for {', '.join(missing)}")
    loaded_tables = load_warehouse(files, store, strict=strict)
    log.info("Loaded %s", ", ".join(loaded_tables) or "no table")
    return store.current()


def run_dashboard(
    spark: SparkSession,
    source: str,
    warehouse: str,
    site: str,
    *,
    title: str = PAGE_TITLE,
) -> Snapshot:
    """Load any empty tables the dashboard depends on, then publish the document under ``site``."""
    warehouse_store = run_load(spark, source, warehouse, tables=DATED_TABLES).store
    return _run_stages(
        _Stage(
            "dashboard",
            TableStore(spark, site, "json"),
            partial(publish_dashboard, warehouse_store, title=title),
        )
    )


def run_orders_to_dashboard(
    spark: SparkSession,
    raw: str,
    staging: str,
    warehouse: str,
    site: str,
    *,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    multi_line: bool = False,
    allow_empty: bool = False,
    title: str = PAGE_TITLE,
    run_id: str | None = None,
) -> Snapshot:
    """Stage the raw orders, rebuild the warehouse from them, and publish its dashboard under ``site``."""
    staging_store = TableStore(spark, staging)
    warehouse_store = TableStore(spark, warehouse)
    return _run_stages(
        _build_extract_stage(raw, staging_store, formats, multi_line, allow_empty),
        _Stage("warehouse", warehouse_store, partial(build_warehouse, staging_store)),
        _Stage(
            "dashboard",
            TableStore(spark, site, "json"),
            partial(publish_dashboard, warehouse_store, title=title),
        ),
        run_id=run_id,
    )
