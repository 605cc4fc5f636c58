"""Reassemble multiline records whose quoted fields contain line breaks, while keeping files splittable.

A line with an odd number of quotes either opens or closes a quoted field. Within a file, such lines therefore
alternate between the first and the last line of a record.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    split,
)

from waybill.model import EXPORT_ORDER, FILE_ORDER
from waybill.operators.numbering import number_rows
from waybill.session import setting, default_zstd_compression
from waybill.sources.formats import read_files, write_files
from waybill.sources.scratch import materialize_to_parquet, create_scratch_folder
from waybill.sources.text_files import SPLIT_KEY, SplitFiles

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two stray quotes could merge a whole file into one record. A quote spanning more lines is treated as unterminated.
MAX_RECORD_LINES = 1_000_000

_QUOTE_COUNT_SQL = "octet_length(line_text) - octet_length(replace(line_text, '\"'))"
_QUOTE_AFTER_TEXT = re.compile(rb'[^";,]"')


def _strip_trailing_cr(record: Column) -> Column:
    return regexp_replace(record, r"\r\z", "")


def _find_quoted_ranges(lines: DataFrame) -> DataFrame:
    odd_quote_lines = materialize_to_parquet(
        lines.filter(f"({_QUOTE_COUNT_SQL}) % 2 = 1").select(*FILE_ORDER)
    )
    quote_boundaries = number_rows(
        odd_quote_lines, EXPORT_ORDER, "turn", per=["file_name"]
    )
    return quote_boundaries.groupBy(
        "file_name", expr("(turn + 1) DIV 2 AS stretch")
    ).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        expr(f"max(line_no) - min(line_no) BETWEEN 1 AND {MAX_RECORD_LINES} AS closed"),
    )


def join_quoted_lines(lines: DataFrame, *, mostly_quoted: bool = False) -> DataFrame:
    """Return one row per record, keyed by its first line number. ``lines`` must be split on line feeds only.

    Carriage returns are preserved inside quotes and stripped from the end of a record. A file with an unterminated
    quote gets an extra row with ``fault`` set to ``open_quote``. ``mostly_quoted`` forces a sort-merge join so that
    the quoted line numbers are never broadcast.
    """
    quoted_ranges = materialize_to_parquet(_find_quoted_ranges(lines))
    quoted_lines = quoted_ranges.filter("closed").selectExpr(
        "file_name", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    quoted_lines = materialize_to_parquet(quoted_lines)
    tagged_lines = lines.join(
        quoted_lines.hint("merge") if mostly_quoted else quoted_lines,
        list(FILE_ORDER),
        "left",
    )
    record_text_sql = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    records = tagged_lines.groupBy("file_name", coalesce("first_line", "line_no")).agg(
        _strip_trailing_cr(expr(record_text_sql))
    )
    errors = quoted_ranges.filter("NOT closed").selectExpr(
        "file_name", "'open_quote' AS fault"
    )
    return records.toDF(*FILE_ORDER, "line_text").unionByName(
        errors, allowMissingColumns=True
    )


def _join_inner_records(
    lines: pa.RecordBatch, is_record_start: np.ndarray
) -> pa.RecordBatch:
    """Reassemble the records between a batch's first non-empty record and its last. Other lines pass through."""
    texts = lines["line_text"]
    starts = np.flatnonzero(is_record_start)
    non_empty_starts = starts[
        ~pc.is_in(texts.take(starts), pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
    ]
    is_inner = np.zeros(len(texts), bool)
    if len(non_empty_starts) and non_empty_starts[0] < starts[-1]:
        is_inner[starts[starts > non_empty_starts[0]][0] : starts[-1]] = True
    offsets = np.flatnonzero(is_record_start | ~is_inner)
    joined_texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(offsets, len(texts)), texts),
        pa.scalar("\n", texts.type),
    )
    fragments = (
        lines.drop_columns("line_text")
        .take(offsets)
        .append_column("line_text", joined_texts)
    )
    fragments = fragments.append_column("in_quote", pa.array(~is_record_start[offsets]))
    return fragments.append_column("is_joined", pa.array(is_inner[offsets]))


def _guess_starts_inside_quote(texts: pa.Array) -> bool:
    """Guess whether the lines start inside a quoted field, assuming that a quote after plain text never opens one."""
    n_quotes = 0
    for text in texts:
        line = text.as_buffer().to_pybytes()
        if closing_quote := _QUOTE_AFTER_TEXT.search(line):
            return (n_quotes + line.count(b'"', 0, closing_quote.end())) % 2 == 1
        n_quotes += line.count(b'"')
    return False


def _join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble records using a running quote count per split. Relies on lines arriving in order, split by split."""
    previous_split, n_quotes = None, 0
    for batch in batches:
        boundaries = {*range(0, len(batch), MAX_RECORD_LINES), len(batch)}
        for name in SPLIT_KEY:
            boundaries.update(
                np.flatnonzero(pc.not_equal(batch[name][1:], batch[name][:-1])) + 1
            )
        for start, stop in pairwise(sorted(boundaries)):
            lines = batch[start:stop]
            (current_split,) = lines[:1].select(SPLIT_KEY).to_pylist()
            if current_split != previous_split:
                previous_split = current_split
                n_quotes = int(
                    current_split["split_start"] > 0
                    and _guess_starts_inside_quote(lines["line_text"])
                )
            cumulative_quotes = np.cumsum(
                np.append(n_quotes, pc.count_substring(lines["line_text"], '"'))
            )
            yield _join_inner_records(lines, cumulative_quotes[:-1] % 2 == 0)
            n_quotes = cumulative_quotes[-1]


class QuotedFiles(SplitFiles):
    """A single-scan reader for files whose quoted fields may contain line breaks.

    Each task parses speculatively, guessing whether its split starts inside a quoted field. Per-split quote counts
    then verify the guesses. A wrong guess costs a shuffle of that split's lines but never affects the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "\n")
        schema = self._scanned.withColumns(
            {"in_quote": lit(True), "is_joined": lit(True)}
        ).schema
        folder = create_scratch_folder(spark) / "pieces"
        # Allowing more concurrent writers than output partitions avoids a sort by the partition column.
        with default_zstd_compression(spark), setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", 3
        ):
            write_files(
                self._scanned.mapInArrow(_join_batches, schema),
                folder,
                "parquet",
                ["is_joined"],
            )
        fragments = read_files(spark, [folder], "parquet", schema)
        self._joined = fragments.filter("is_joined")
        self._loose = fragments.filter("NOT is_joined")
        # Unjoined lines suffice: they include each split's first and last line, and joined records have balanced quotes.
        self._count_splits(
            self._loose,
            n_quotes=F.sum(expr(_QUOTE_COUNT_SQL)),
            in_quote=min_by("in_quote", "row_id"),
        )

    def _checked_pieces(self) -> tuple[DataFrame, DataFrame]:
        """Return the joined records and unjoined lines, exploding records from mispredicted splits back into lines."""
        mispredicted_splits = (
            self._split_starts("n_quotes")
            .filter("in_quote != (before % 2 = 1)")
            .select(*SPLIT_KEY)
        )
        if mispredicted_splits.isEmpty():
            return self._joined, self._loose
        exploded_df = self._joined.join(
            mispredicted_splits, SPLIT_KEY, "left_semi"
        ).select("*", posexplode(split("line_text", "\n")))
        restored_lines = exploded_df.selectExpr(
            *SPLIT_KEY, "row_id + pos AS row_id", "col AS line_text"
        )
        return self._joined.join(
            mispredicted_splits, SPLIT_KEY, "left_anti"
        ), restored_lines.unionByName(self._loose.select(*restored_lines.columns))

    def records_and_landmarks(self) -> tuple[DataFrame, DataFrame]:
        """Return records as ``join_quoted_lines`` does, plus a subset with each file's header, last record and error.

        Records are reassembled in the task that reads them. Only lines at batch boundaries are shuffled.
        """
        joined_records, unjoined_lines = map(self._numbered, self._checked_pieces())
        inner_records = joined_records.withColumn(
            "line_text", _strip_trailing_cr(col("line_text"))
        )
        boundary_records = materialize_to_parquet(
            join_quoted_lines(
                materialize_to_parquet(unjoined_lines), mostly_quoted=True
            ).unionByName(self.unread())
        )
        return (
            inner_records.unionByName(boundary_records, allowMissingColumns=True),
            boundary_records,
        )
