"""Read a folder of text files as numbered lines. Large files are split across tasks without shuffling the lines."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    raise_error,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from waybill.operators.joins import join_lookup
from waybill.session import set_utc_timezone, setting
from waybill.sources.folders import Folder
from waybill.sources.scratch import materialize_to_parquet

SPLIT_KEY = ["file_path", "split_start"]
# Commit markers and checksum files that writers create alongside their output.
_MARKER_FILE_PATTERN = r"/(_SUCCESS|_started_[^/]*|_committed_[^/]*|\.[^/]*\.crc)$"


def deterministic_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across scans within the block, even if executors are added or removed."""
    return setting(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )


def _file_name(path: str) -> Column:
    """Return the file name, or the full path for globs, which can match same-named files in different folders."""
    is_glob = bool(set(path) & set("*?[{"))
    encoded = (
        regexp_replace("file_path", ":///", ":/")
        if is_glob
        else substring_index("file_path", "/", -1)
    )
    return url_decode(replace(encoded, lit("+"), lit("%2B"))).alias("file_name")


def _cumulative_sum(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("file_path").orderBy("split_start"))


def _build_split_metadata(
    lines_df: DataFrame, name: Column, **aggregations: Column
) -> DataFrame:
    """Return each split's file, ``aggregations``, and the ``shift`` offset from row ids to line numbers."""
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(
        expr("max(row_id) - min(row_id) + 1 AS n_lines"),
        F.max("row_id").alias("last_row_id"),
        *(agg_expr.alias(alias) for alias, agg_expr in aggregations.items()),
    )
    return splits_df.select(
        "*", name, (_cumulative_sum("n_lines") - col("last_row_id")).alias("shift")
    )


class SplitFiles:
    """Base reader for the files at a path. Subclasses scan once on construction to count the lines per split.

    Spark's reader handles any compression and, if ``line_sep`` is unset, any line ending. It strips byte order
    marks. Use within ``deterministic_splits``; a later scan fails if the split boundaries have changed.
    """

    def __init__(self, spark: SparkSession, path: str, line_sep: str | None):
        set_utc_timezone(spark)
        self._spark, self._path = spark, str(path)
        self._scanned = spark.read.text(self._path, lineSep=line_sep).selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line_text",
        )

    def _count_splits(self, lines_df: DataFrame, **aggregations: Column) -> None:
        """Materialize split metadata. ``lines_df`` must include the first and last line of every split."""
        self._splits = materialize_to_parquet(
            _build_split_metadata(lines_df, _file_name(self._path), **aggregations)
        )

    def lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` (1-based within each file) and ``line_text``."""
        return self._numbered(self._scanned)

    def _split_starts(self, column: str) -> DataFrame:
        """Return split metadata with ``before``, the sum of ``column`` over earlier splits of the same file."""
        return self._splits.withColumn("before", _cumulative_sum(column) - col(column))

    def _numbered(self, lines_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            lines_df,
            self._splits.select(
                *SPLIT_KEY, "n_lines", "last_row_id", "file_name", "shift"
            ),
            SPLIT_KEY,
        )
        in_split_range = expr("last_row_id - row_id BETWEEN 0 AND n_lines - 1")
        split_error = raise_error(
            "The files were split differently than when their lines were counted"
        )
        # Guard both columns; a later filter on an unguarded one would silently drop unmatched lines.
        columns = {
            "file_name": col("file_name"),
            "line_no": col("row_id") + col("shift"),
        }
        guarded_columns = [
            when(in_split_range, column).otherwise(split_error).alias(name)
            for name, column in columns.items()
        ]
        return joined_df.select(*guarded_columns, "line_text")

    def unread(self) -> DataFrame:
        """Return a row with null text for each file that is empty or that Spark skips as hidden."""
        hidden_files = Folder(self._spark, self._path).hidden_files()
        paths = pa.array([*self._scanned.inputFiles(), *hidden_files], pa.string())
        files_df = self._spark.createDataFrame(pa.table({"file_path": paths})).filter(
            ~col("file_path").rlike(_MARKER_FILE_PATTERN)
        )
        error_code = when(col("file_path").rlike("/[_.][^/]*$"), "hidden_name").alias(
            "fault"
        )
        unread_df = files_df.select(_file_name(self._path), error_code).join(
            self._splits, "file_name", "left_anti"
        )
        return unread_df.selectExpr(
            "file_name", "bigint(NULL) AS line_no", "string(NULL) AS line_text", "fault"
        )


class TextFiles(SplitFiles):
    """Reader for text files with one record per line."""

    def __init__(self, spark: SparkSession, path: str, line_sep: str | None = None):
        non_empty_line = when(col("line_text") != "", struct("row_id", "line_text"))
        super().__init__(spark, path, line_sep)
        self._count_splits(self._scanned, summary=F.min(non_empty_line))

    def landmarks(self) -> DataFrame:
        """Return each split's first non-empty line and last line number, plus ``unread`` files, without a rescan."""
        boundaries_expr = "stack(2, summary.row_id + shift, summary.line_text, last_row_id + shift, '') AS (line_no, line_text)"
        return self._splits.selectExpr("file_name", boundaries_expr).unionByName(
            self.unread(), allowMissingColumns=True
        )
