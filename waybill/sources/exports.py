"""Parse order exports: delimited UTF-8 files, each with its own header.

Spark's CSV reader applies one schema to all files, but exports can have reordered, extra or misspelled
columns. Files are therefore read as text, each line is joined to its file's header, and values are
selected by column name. Large files remain splittable like any text file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from waybill.functions.delimited import (
    BYTE_ORDER_MARK,
    null_if_missing,
    split_fields,
    unquote,
    split_raw_fields,
)
from waybill.model import EXPORT_HEADERS, EXPORT_ORDER, FILE_ORDER
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import number_rows, add_running_totals
from waybill.operators.sizes import has_small_sources
from waybill.sources.quoted_lines import QuotedFiles
from waybill.sources.scratch import materialize_to_parquet
from waybill.sources.text_files import TextFiles

REJECTED_FILES = "refused_files"
OVERLONG_LINES = "overlong_lines"
OVERLONG_COLUMNS = ("file_name", "line_no", "n_fields", "n_columns")


@dataclass(frozen=True, eq=False)
class FileLayout:
    """A file's field delimiter and the mapping from its required headers to column names."""

    separator: str
    headers: Mapping[str, str]

    @property
    def required(self) -> str:
        return "array({})".format(", ".join(f"'{header}'" for header in self.headers))


RAW_LAYOUT = FileLayout(";", EXPORT_HEADERS)


@cache
def line_fields(layout: FileLayout = RAW_LAYOUT) -> Column:
    """Split ``line_text`` into raw fields, which is sufficient for counting them."""
    return split_raw_fields(col("line_text"), layout.separator)


@cache
def _parse_header_names(layout: FileLayout) -> Column:
    return split_fields(
        regexp_replace("header", rf"\A{BYTE_ORDER_MARK}", ""), layout.separator
    )


@cache
def _clean_field_values() -> Column:
    return transform("fields", lambda field: null_if_missing(unquote(field)))


def file_read_error(lines: DataFrame) -> Column:
    """Return an aggregate expression for a file's read error, or null if the reader reported none."""
    return F.max(
        "fault" if "fault" in lines.columns else lit(None).cast("string")
    ).alias("fault")


def validate_headers(files: DataFrame, layout: FileLayout = RAW_LAYOUT) -> DataFrame:
    """Validate each file using its ``fault`` and its ``header`` line, which is null for an empty or blank file."""
    return files.withColumn(
        "names", coalesce(_parse_header_names(layout), array())
    ).selectExpr(
        "*",
        f"coalesce(startswith(header, '{BYTE_ORDER_MARK}'), false) AS has_bom",
        "size(names) AS n_columns",
        f"array_join(sort_array(array_except({layout.required}, names)), '|') AS missing_columns",
        f"array_join(sort_array(array_except(names, {layout.required})), '|') AS extra_columns",
        "coalesce(fault, CASE WHEN header IS NULL THEN 'no_header'"
        " WHEN missing_columns != '' THEN 'missing_columns' END) AS reason",
        "reason IS NULL AS accepted",
    )


def _build_file_metadata(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's header, validation result, first zero-based index per column name and line number ``span``."""

    def build_indices_sql(names_sql: str) -> str:
        return f"transform({names_sql}, name -> int(array_position(names, name)) - 1)"

    extra_names = f"array_except(names, {layout.required})"
    non_empty_line_no = expr("IF(line_text != '', line_no, NULL)")
    files = lines.groupBy("file_name").agg(
        F.min(non_empty_line_no).alias("header_line_no"),
        min_by("line_text", non_empty_line_no).alias("header"),
        F.max("line_no").alias("last_line_no"),
        file_read_error(lines),
    )
    return validate_headers(files, layout).selectExpr(
        "file_name",
        "header_line_no",
        "CAST(last_line_no AS decimal(20)) - header_line_no AS span",
        "names",
        "n_columns",
        "missing_columns",
        "reason",
        "accepted",
        f"{build_indices_sql(layout.required)} AS places",
        f"map_from_arrays({extra_names}, {build_indices_sql(extra_names)}) AS extra_places",
    )


def number_records(records: DataFrame) -> DataFrame:
    """Select the known columns of raw records and add a 1-based ``record_no`` per file."""
    numbered_df = number_rows(records, EXPORT_ORDER, "record_no", per=["file_name"])
    return numbered_df.select("file_name", "record_no", *EXPORT_HEADERS.values())


class ParsedExport:
    """A set of files classified into records, overlong lines (too many fields) and rejected files.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``. Headers are read eagerly, from ``boundary_lines``
    if given, which must contain every file's first non-empty line and last line number.
    """

    def __init__(
        self,
        lines: DataFrame,
        boundary_lines: DataFrame | None = None,
        layout: FileLayout = RAW_LAYOUT,
    ):
        self._layout = layout
        self._files = materialize_to_parquet(
            _build_file_metadata(
                lines if boundary_lines is None else boundary_lines, layout
            )
        )
        self._split = lines.filter("line_text != ''").withColumn(
            "fields", line_fields(layout)
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        path: str,
        *,
        multi_line: bool = False,
        layout: FileLayout = RAW_LAYOUT,
    ) -> ParsedExport:
        """Read the files in a folder or matching a glob. ``multi_line`` allows line breaks in quoted fields."""
        if multi_line:
            return cls(*QuotedFiles(spark, path).records_and_landmarks(), layout)
        files = TextFiles(spark, path)
        return cls(files.lines(), files.landmarks(), layout)

    @cached_property
    def tally(self) -> Row:
        """The file counts ``n_accepted`` and ``n_refused``, and the total line number ``span`` of all files."""
        counts = (
            "count_if(accepted) AS n_accepted",
            "count_if(NOT accepted) AS n_refused",
        )
        return self._files.selectExpr(*counts, "coalesce(sum(span), 0) AS span").first()

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their ``missing_columns`` and rejection ``reason``."""
        return self._files.filter("NOT accepted").select(
            "file_name", "missing_columns", "reason"
        )

    def _under_headers(self, files: DataFrame) -> DataFrame:
        return join_lookup(self._split, files.filter("accepted"), ["file_name"]).filter(
            "accepted"
        )

    def fitting_lines(self) -> DataFrame:
        """Return the headers and records of accepted files, with the header's ``names`` and each line's ``cells``."""
        valid_lines = self._under_headers(self._files).filter(
            "line_no = header_line_no OR size(fields) <= n_columns"
        )
        return valid_lines.withColumns(
            {
                "cells": _clean_field_values(),
                "is_record": expr("line_no > header_line_no"),
            }
        )

    def _judged(self, files: DataFrame, *extra_exprs: str) -> DataFrame:
        lines = self._under_headers(files).filter("line_no > header_line_no")
        is_record = size("fields") <= col("n_columns")
        return lines.withColumns(
            {"is_record": is_record, "cells": when(is_record, _clean_field_values())}
        ).selectExpr(
            "file_name",
            "line_no",
            *(
                f"get(cells, places[{index}]) AS {name}"
                for index, name in enumerate(self._layout.headers.values())
            ),
            "transform_values(extra_places, (name, place) -> get(cells, place)) AS extra_cells",
            "is_record",
            "size(fields) AS n_fields",
            "n_columns",
            *extra_exprs,
        )

    def judged_lines(self) -> DataFrame:
        """Parse the data lines of accepted files into named string columns and flag overlong lines, in one pass.

        Missing trailing fields are null. Extra columns vary by file, so they are stored by name in the
        ``extra_cells`` map. An overlong line has ``is_record`` false and keeps ``line_text`` instead of parsed values.
        """
        return self._judged(self._files, "IF(is_record, NULL, line_text) AS line_text")

    def lines_in_sequence(self) -> DataFrame:
        """Return ``judged_lines`` without ``line_text``, adding a ``position`` that increases by file name and line.

        Line numbers are shifted by a cumulative per-file offset, which avoids shuffling the lines. Rows are
        renumbered only if the line numbers are too sparse for the result to fit in 64 bits.
        """
        if self.tally.span >= 2**63:
            return number_rows(self._judged(self._files), FILE_ORDER, "position")
        files = self._files.filter("accepted")
        if has_small_sources(files):
            files = files.withColumn(
                "running_span", F.sum("span").over(Window.orderBy("file_name"))
            )
        else:
            files = materialize_to_parquet(
                add_running_totals(files, {"span": col("span")}, ["file_name"])
            )
        files_with_offsets = files.withColumn(
            "before", expr("bigint(running_span - span)")
        )
        return self._judged(
            files_with_offsets, "line_no - header_line_no + before AS position"
        )

    def records(self) -> DataFrame:
        """Return the valid records from ``judged_lines``."""
        return (
            self._judged(self._files)
            .filter("is_record")
            .drop("is_record", "n_fields", "n_columns")
        )
