"""Read and write Parquet, CSV and JSON so that all values round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from waybill.session import set_utc_timezone

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_INTERNAL_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# A null marker that never occurs in the data lets the reader distinguish an empty field (null) from "" (empty string).
_PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\0null\0"}

MALFORMED_ROW = "malformed_row"

WRITE_OPTIONS = {
    "parquet": {},
    "csv": _INTERNAL_CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_INTERNAL_CSV_OPTIONS,
        **_PRESERVE_EMPTY_STRING_OPTIONS,
        "multiLine": "true",
    },
    "json": {},
}


def _get_json_encoded_columns(
    schema: StructType, file_format: str
) -> dict[str, DataType]:
    """Return the nested columns that must be serialized as JSON strings when the format is CSV."""
    nested_types = (ArrayType, MapType, StructType) if file_format == "csv" else ()
    return {
        column.name: column.dataType
        for column in schema
        if isinstance(column.dataType, nested_types)
    }


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to ``path``, which must not already exist."""
    if nested_columns := _get_json_encoded_columns(df.schema, file_format):
        df = df.withColumns({name: to_json(name) for name in nested_columns})
    df.write.save(
        path,
        file_format,
        partitionBy=list(partition_by) or None,
        **WRITE_OPTIONS[file_format],
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_files``. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return spark.range(1).select(*null_columns).limit(0)
    nested_columns = _get_json_encoded_columns(schema, file_format)
    storage_schema = StructType(
        [
            StructField(c.name, StringType()) if c.name in nested_columns else c
            for c in schema
        ]
    )
    df = spark.read.load(
        list(paths), file_format, storage_schema, **READ_OPTIONS[file_format]
    )
    return (
        df.withColumns(
            {name: from_json(name, dtype) for name, dtype in nested_columns.items()}
        )
        if nested_columns
        else df
    )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    multi_line: bool = False,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read external comma-delimited CSV with a header. Columns are strings unless ``infer_types`` is set.

    Mismatched headers across part files raise an error, as does a row with more or fewer fields than its header,
    unless ``keep_malformed`` is set to capture its raw text in ``malformed_row``. Type inference costs a second pass.
    ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    set_utc_timezone(spark)
    # Disable column pruning, which would stop the parser from detecting rows with the wrong field count.
    validation_options = {
        "enforceSchema": "false",
        "columnPruning": "false",
        "columnNameOfCorruptRecord": MALFORMED_ROW,
    }
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **_PRESERVE_EMPTY_STRING_OPTIONS,
        **validation_options,
        inferSchema=infer_types,
        multiLine=multi_line,
    )
    df = reader.csv(path, mode="FAILFAST")
    if not keep_malformed:
        return df
    return reader.csv(
        path,
        StructType([*df.schema, StructField(MALFORMED_ROW, StringType())]),
        mode="PERMISSIVE",
    )
