"""Batch and streaming readers for the Parquet feeds at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from waybill.model import EXPORT_HEADERS, WAREHOUSE_TABLES
from waybill.operators.columns import MissingColumnsError, require_columns
from waybill.session import set_utc_timezone

# The export's non-string columns. Dates, day counts and amounts arrive as strings because they are dirty.
NUMERIC_COLUMN_TYPES = {
    **{name: "bigint" for name in EXPORT_HEADERS.values() if name.endswith("_id")},
    **dict.fromkeys(("price", "latitude", "longitude"), "double"),
}

_EXPORT_COLUMNS_DDL = ", ".join(
    f"{name} {NUMERIC_COLUMN_TYPES.get(name, 'string')}"
    for name in EXPORT_HEADERS.values()
)
_SHIPMENT_KEYS_DDL = "shipping_mode_id bigint, order_region_id bigint"

FEED_SCHEMAS = {
    "order_lines": f"line_no bigint, {_EXPORT_COLUMNS_DDL}",
    "order_line_updates": f"line_no bigint, received_at timestamp, {_EXPORT_COLUMNS_DDL}",
    "export_lines": "line_no bigint, file_name string, line_text string",
    "date_file": "id_date bigint, full_date string",
    "sales_file": f"id_sales bigint, id_date bigint, sales_value double, {_SHIPMENT_KEYS_DDL}, category_id bigint",
    "profit_file": f"id_profit bigint, id_date bigint, profit_value double, {_SHIPMENT_KEYS_DDL}, category_id bigint",
    "shipping_file": f"id_shipping bigint, id_date bigint, shipping_delay double, {_SHIPMENT_KEYS_DDL}",
    "category_lookup": "category_name_id bigint, category_name string",
    "region_lookup": "order_region_id bigint, order_region_name string",
    "mode_lookup": "shipping_mode_id bigint, shipping_mode_name string",
}

# Sentinel value per data type, read in place of a column that is missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff'",
    "int": "-2147483647",
    "bigint": "-9223372036854775783L",
    "double": "-1.7976931348623151E308D",
    "timestamp": "TIMESTAMP '9999-12-31 23:59:59.999983Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999983'",
}


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


# Columns, in all accepted spellings, that must be present in every file of a table if present in any.
_REQUIRED_COLUMNS = {
    *(header.lower() for header in EXPORT_HEADERS),
    *(name for schema in FEED_SCHEMAS.values() for name in _column_names(schema)),
    *(name for table in WAREHOUSE_TABLES for name in table.columns),
}


def feed_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def _build_sentinel_schema(schema: StructType) -> tuple[StructType, dict[str, str]]:
    """Return a schema that defaults missing required columns to sentinels, and a SQL predicate to detect each."""
    sentinels = {
        c.name: _MISSING_COLUMN_SENTINELS.get(c.dataType.simpleString())
        for c in schema
        if c.name.lower() in _REQUIRED_COLUMNS
    }
    sentinels = {name: sentinel for name, sentinel in sentinels.items() if sentinel}
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel} for name, sentinel in sentinels.items()
    }
    sentinel_schema = StructType(
        [StructField(c.name, c.dataType, metadata=defaults.get(c.name)) for c in schema]
    )
    return sentinel_schema, {
        name: f"`{name}` = {sentinel}" for name, sentinel in sentinels.items()
    }


def _missing_columns_sql(predicates: Mapping[str, str]) -> str:
    return "array_compact(array({}))".format(
        ", ".join(
            f"IF({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
        )
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its inferred schema. Jobs that write use this to validate their input columns.

    Spark infers the schema from one file, so the other files are checked for missing required columns. Sentinels
    lie outside the range of real values, so min/max statistics let the check skip the rows of complete files.
    """
    set_utc_timezone(spark)
    df = spark.read.parquet(path)
    sentinel_schema, predicates = _build_sentinel_schema(df.schema)
    if predicates:
        invalid_df = (
            spark.read.schema(sentinel_schema)
            .parquet(path)
            .filter(" OR ".join(predicates.values()))
        )
        violation = (
            invalid_df.selectExpr(
                _missing_columns_sql(predicates), "_metadata.file_path"
            )
            .orderBy("file_path")
            .first()
        )
        if violation:
            raise MissingColumnsError(*violation)
    return df


def read_validated_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed and validate that none of its files is missing a column."""
    return require_columns(
        read_parquet(spark, feed_path(folder, name)), _column_names(FEED_SCHEMAS[name])
    )


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, which avoids schema inference."""
    set_utc_timezone(spark)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


def stream_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a feed as a file stream. The stream fails if a file is missing a required column."""
    set_utc_timezone(spark)
    sentinel_schema, predicates = _build_sentinel_schema(
        StructType.fromDDL(FEED_SCHEMAS[name])
    )
    reader = spark.readStream.schema(sentinel_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Using a glob allows the path to be either a single file or a folder.
    stream_df = reader.parquet(feed_path(folder, "{" + name + "}"))
    error_message_sql = f"'Columns missing from a file of {name}: ' || array_join({_missing_columns_sql(predicates)}, ', ')"
    validated_df = stream_df.filter(
        f"IF({' OR '.join(predicates.values())}, raise_error({error_message_sql}), true)"
    )
    # Replace the column metadata so that sentinel defaults do not leak into downstream table schemas.
    return validated_df.select(
        *(
            col(column).alias(column, metadata={"checked": True})
            for column in sentinel_schema.names
        )
    )
