"""Transactional table store that commits all of a job's output atomically.

Spark writes each table to a new folder, ``<root>/<table>/<id>``. The folders are committed together
by writing a small JSON manifest under ``<root>/_versions``. A job that fails before committing leaves
only unreferenced folders. Nothing is overwritten or deleted, so readers of an older version are
unaffected. A store supports only one writing job at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from waybill.session import run_in_parallel, set_utc_timezone
from waybill.sources.folders import Folder, TemporaryFolder
from waybill.sources.formats import WRITE_OPTIONS, read_files, write_files
from waybill.sources.scratch import (
    materialize_to_parquet,
    resolve_output_folder,
    create_scratch_folder,
)

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_WRITERS_PER_PARTITION = 8
FOLDERS_PER_MERGE = 16


class TableStore:
    """A folder of tables that are committed atomically."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose from {sorted(WRITE_OPTIONS)}"
            )
        set_utc_timezone(spark)
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format
        self.marks: dict[str, Any] = {}

    def noting(self, name: str, value: Any) -> TableStore:
        """Return a copy of the store that adds this metadata, such as a batch id, to each successful transaction."""
        tagged_store = copy(self)
        tagged_store.marks = {**self.marks, name: value}
        return tagged_store

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the contents of the given tables in a single transaction."""
        with self.draft() as txn:
            txn.replace(tables)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        txn = Transaction(self)
        try:
            yield txn
            txn.notes.update(self.marks)
            txn.publish()
        finally:
            txn.release()

    def stale_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, for cleanup under the owner's retention policy."""
        snapshot = self.current()
        referenced = {
            folder for name in snapshot.tables for folder in snapshot.folders(name)
        }
        partition_parents = {
            folder.rpartition(f"/{_PARTITION_COLUMN}=")[0] for folder in referenced
        }
        candidates = []
        for table in self.root.names("[^_]*"):
            for write_dir in (
                f"{table}/{name}"
                for name in self.root.names(f"{table}/{'[0-9a-f]' * 32}")
            ):
                if self.root / write_dir in partition_parents:
                    candidates += [
                        self.root / f"{write_dir}/{partition}"
                        for partition in self.root.names(
                            f"{write_dir}/{_PARTITION_COLUMN}=*"
                        )
                    ]
                else:
                    candidates.append(self.root / write_dir)
        return [folder for folder in candidates if folder not in referenced]


def open_store(
    spark: SparkSession, root: str | None = None, file_format: str = "parquet"
) -> TableStore:
    """Open the store at ``root``, defaulting to an empty temporary store that lasts until the application ends."""
    return TableStore(spark, resolve_output_folder(spark, root), file_format)


def _manifest_name(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"


def _find_latest_version(root: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
    upper_bound = 1
    while _manifest_name(upper_bound) in root:
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: _manifest_name(version) not in root,
    )


class Snapshot:
    """The tables and metadata of one committed store version, by default the latest."""

    def __init__(self, store: TableStore, version: int | None = None):
        self.store = store
        self.spark = store.spark
        self.version = _find_latest_version(store.root) if version is None else version
        manifest = (
            json.loads(store.root.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _parts(self, name: str) -> dict[str, str]:
        return self.tables[name]["parts"] if name in self else {}

    def _format(self, name: str) -> str:
        return self.tables[name]["format"] if name in self else self.store.file_format

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def folders(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the given partitions."""
        partition_dirs = self._parts(name)
        return [
            self.store.root / partition_dirs[label]
            for label in (partition_dirs if partitions is None else partitions)
            if label in partition_dirs
        ]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"No table {name!r} has been published in {self.store.root.path}"
            )
        return read_files(
            self.spark,
            self.folders(name, partitions),
            self._format(name),
            self._schema(name),
        )

    def table_note(self, name: str, key: str) -> Any:
        """Return a table metadata value, or None if it has not been set since the table was last written."""
        return self.tables.get(name, {}).get("notes", {}).get(key)

    def has_rows(self, name: str) -> bool:
        """Return whether the table has any rows. Missing tables and incomplete writes count as empty."""
        return bool(self._parts(name)) and not self.read(name).isEmpty()


class Transaction(Snapshot):
    """A pending store version. It reads its own writes; other readers see them after ``publish``."""

    def __init__(self, store: TableStore):
        super().__init__(store)
        self._lock = Lock()
        self._scratch: TemporaryFolder | None = None
        self._published = self._listing()

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if name not in self:
            self._set(name, schema, self.store.file_format, {})

    def drop(self, name: str) -> None:
        """Drop a table from the next version if it exists."""
        with self._lock:
            self.tables.pop(name, None)

    def note(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value to be committed with the tables."""
        with self._lock:
            self.notes[name] = value

    def note_table(self, name: str, key: str, value: Any) -> None:
        """Set a small JSON metadata value on a table. The next write to the table clears it."""
        with self._lock:
            self.tables[name].setdefault("notes", {})[key] = value

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the contents of the given tables in parallel."""
        run_in_parallel(
            self.spark,
            lambda name: self._add(name, tables[name], self.store.file_format, {}),
            tables,
        )

    def append(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Append to the tables in parallel without modifying existing files. Return the new partition labels."""

        def append_table(name: str) -> str:
            return self._add(
                name,
                self._shaped(name, tables[name]),
                self._format(name),
                self._parts(name),
            )

        return run_in_parallel(self.spark, append_table, tables)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replaced: Iterable[str] | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Write one folder per value of ``partition_expr``, superseding the ``replaced`` partitions (default: all).

        ``gather`` rebalances the rows first so that not every task writes a file to every partition.
        """
        partitions = {}
        file_format = self.store.file_format
        if replaced is not None:
            df = self._shaped(name, df)
            replaced_labels = set(replaced)
            file_format = self._format(name)
            partitions = {
                label: folder
                for label, folder in self._parts(name).items()
                if label not in replaced_labels
            }
        output_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        if gather:
            salt = pmod(xxhash64(df.columns[0]), lit(_WRITERS_PER_PARTITION))
            output_df = (
                output_df.withColumn("_writer", salt)
                .hint("rebalance", _PARTITION_COLUMN, "_writer")
                .drop("_writer")
            )
        folder = f"{name}/{uuid4().hex}"
        write_files(
            output_df, self.store.root / folder, file_format, [_PARTITION_COLUMN]
        )
        for partition_dir in self.store.root.names(f"{folder}/{_PARTITION_COLUMN}=*"):
            partitions[partition_dir.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                f"{folder}/{partition_dir}"
            )
        self._set(name, df.schema, file_format, partitions)

    def expose(
        self, name: str, source: str, partition: str, columns: Iterable[str]
    ) -> None:
        """Register selected columns of one Parquet table partition as a separate table, without copying data."""
        if self._format(source) != "parquet":
            raise ValueError(f"{source} must be stored as Parquet to be read in part")
        schema = self._schema(source)
        selected_partitions = {
            label: folder
            for label, folder in self._parts(source).items()
            if label == partition
        }
        self._set(
            name,
            StructType([schema[column] for column in columns]),
            "parquet",
            selected_partitions,
        )

    def replace_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Iterable[str]],
    ) -> None:
        """Compute ``df`` once and replace several tables, routing rows by ``target_table`` and projecting per table."""
        if self.store.file_format == "parquet":
            temp_table = next(iter(columns_by_table)) + "_split"
            self.replace_parts(temp_table, df, target_table, gather=False)
            for name, columns in columns_by_table.items():
                self.expose(name, temp_table, name, columns)
            self.drop(temp_table)
        else:
            materialized_df = self.keep(df)
            self.replace(
                {
                    name: materialized_df.filter(target_table == name).select(*columns)
                    for name, columns in columns_by_table.items()
                }
            )

    def compact(self, name: str) -> None:
        """Run tiered compaction on an appended table, merging its newest folders once enough share a level.

        A label has one ``+`` per compaction level. Both the folder count and the number of rewrites per row grow
        logarithmically with the number of appends.
        """
        while (
            len(latest_labels := list(self._parts(name))[-FOLDERS_PER_MERGE:])
            == FOLDERS_PER_MERGE
        ):
            if latest_labels[0].count("+") != (level := latest_labels[-1].count("+")):
                return
            metadata = self.tables[name].get("notes", {})
            retained_partitions = {
                label: folder
                for label, folder in self._parts(name).items()
                if label not in latest_labels
            }
            self._add(
                name,
                self.read(name, latest_labels),
                self._format(name),
                retained_partitions,
                "+" * (level + 1),
            )
            self.tables[name]["notes"] = metadata

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse across writes. The result is valid until the transaction ends."""
        with self._lock:
            self._scratch = self._scratch or create_scratch_folder(self.spark)
        return materialize_to_parquet(df, self._scratch, self.spark)

    def publish(self) -> None:
        """Commit all completed writes. Fails if another job has committed in the meantime."""
        with self._lock:
            manifest = self._listing()
            if manifest != self._published:
                self.store.root.create_text(
                    f"{_VERSIONS_DIR}/{self.version + 1:012d}.json", manifest
                )
                self.version, self._published = self.version + 1, manifest

    def release(self) -> None:
        """Delete the temporary files written by ``keep``."""
        if self._scratch:
            self._scratch.remove()

    def _listing(self) -> str:
        return json.dumps({"tables": self.tables, "notes": self.notes})

    def _set(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        partitions: Mapping[str, str],
    ) -> None:
        with self._lock:
            self.tables[name] = {
                "schema": schema.jsonValue(),
                "format": file_format,
                "parts": partitions,
            }

    def _shaped(self, name: str, df: DataFrame) -> DataFrame:
        """Reorder columns to match the stored schema. Raise ValueError if column names or types differ."""
        if name not in self:
            return df
        schema = self._schema(name)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _add(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        retained_partitions: Mapping[str, str],
        suffix: str = "",
    ) -> str:
        write_id = uuid4().hex
        write_files(df, self.store.root / f"{name}/{write_id}", file_format)
        self._set(
            name,
            df.schema,
            file_format,
            {**retained_partitions, write_id + suffix: f"{name}/{write_id}"},
        )
        return write_id + suffix
