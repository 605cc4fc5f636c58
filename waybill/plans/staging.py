"""Extract stage: load raw order lines into the staging table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from waybill.functions.parsing import TIMESTAMP_FORMATS
from waybill.model import (
    EXPORT_ORDER,
    TIMESTAMP_FORMATS_KEY,
    POSITION_ORDER,
    STAGING,
    STAGING_ORDER,
)
from waybill.operators.cleaning import stage_lines, filter_valid_lines
from waybill.operators.columns import require_columns
from waybill.sources.exports import (
    OVERLONG_COLUMNS,
    OVERLONG_LINES,
    REJECTED_FILES,
    ParsedExport,
)
from waybill.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)


class NoAcceptedFileError(RuntimeError):
    """Raised when no raw file is accepted. The tables from the last successful extract remain current."""


def get_stored_timestamp_formats(snapshot: Snapshot) -> Sequence[str]:
    """Return the timestamp formats used to parse the stored order lines. Later loads must use the same formats."""
    return snapshot.notes.get(TIMESTAMP_FORMATS_KEY, TIMESTAMP_FORMATS)


def replace_staging(
    staged_lines: DataFrame, store: TableStore, formats: Sequence[str]
) -> None:
    """Overwrite staging with typed lines whose sort key is ``line_no``."""
    with store.draft() as draft:
        draft.replace({STAGING: staged_lines})
        draft.note(STAGING_ORDER, EXPORT_ORDER)
        draft.note(TIMESTAMP_FORMATS_KEY, formats)


def extract(
    raw_df: DataFrame, store: TableStore, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> None:
    """Overwrite staging from a table of raw order lines. Fails before writing if a source column is missing."""
    replace_staging(
        stage_lines(require_columns(raw_df, EXPORT_ORDER), formats), store, formats
    )


def write_records(
    draft: Transaction,
    table: str,
    classified_lines: DataFrame,
    rejected_files: DataFrame,
) -> None:
    """Overwrite ``table`` with the well-formed records. Overlong lines and rejected files go to separate tables."""
    overlong_columns = [
        *OVERLONG_COLUMNS,
        *({"line_text"} & set(classified_lines.columns)),
    ]
    record_columns = classified_lines.drop(
        "is_record", "n_fields", "n_columns", "line_text"
    ).columns
    target_table = when(col("is_record"), table).otherwise(OVERLONG_LINES)
    draft.replace_split(
        classified_lines,
        target_table,
        {table: record_columns, OVERLONG_LINES: overlong_columns},
    )
    draft.replace({REJECTED_FILES: rejected_files})


def extract_files(
    export: ParsedExport,
    store: TableStore,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    allow_empty: bool = False,
) -> None:
    """Overwrite staging from raw files, recording rejected files and overlong lines in separate tables.

    If no file is accepted, only the rejected files table is committed and the run fails, unless ``allow_empty`` is
    set. The text of overlong lines is not stored because their PII fields cannot be identified.
    """
    details_hint = f"see {REJECTED_FILES} in {store.root.path}"
    with store.draft() as draft:
        if not (export.tally.n_accepted or allow_empty):
            draft.replace({REJECTED_FILES: export.refused_files()})
            draft.publish()
            raise NoAcceptedFileError(
                f"None of {export.tally.n_refused} raw files was accepted; {details_hint}"
            )
        write_records(
            draft,
            STAGING,
            stage_lines(export.lines_in_sequence(), formats),
            export.refused_files(),
        )
        draft.note(STAGING_ORDER, POSITION_ORDER)
        draft.note(TIMESTAMP_FORMATS_KEY, formats)
    if export.tally.n_refused:
        log.warning("Raw files refused: %d; %s", export.tally.n_refused, details_hint)


def read_staged(snapshot: Snapshot) -> tuple[DataFrame, Sequence[str]]:
    """Return the valid lines of a stored staging table and their sort columns."""
    return filter_valid_lines(snapshot.read(STAGING)), snapshot.notes[STAGING_ORDER]
