"""Batch jobs that run on a data folder. Jobs that write tables return results read back from storage.

Tables are written under ``output``. If it is omitted, they go to a temporary folder that lasts
until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.datasets import open_warehouse, read_clean_lines
from waybill.model import (
    CATEGORY,
    CUSTOMER,
    DATE,
    DATED_TABLES,
    DIM_DATE,
    FACT_PROFIT,
    FACT_SALES,
    FACT_SHIPPING,
    FACT_TABLES,
    FOREIGN_KEYS,
    GEOGRAPHY,
    LOOKUP_TABLES,
    NAME_DIMENSIONS,
    PRODUCT,
    STAGING,
    STAR_TABLES,
    Table,
)
from waybill.operators.columns import union_with_label
from waybill.operators.dimensions import (
    join_lookup_keys,
    build_dimension,
    build_name_dimensions,
    union_name_dimensions,
)
from waybill.operators.versions import ITEM_KEY, VERSION_COLUMNS
from waybill.plans import corrections, runs
from waybill.plans.loading import build_load_report
from waybill.plans.lookups import merge_lookups, read_merged_lookups
from waybill.plans.publishing import DASHBOARD
from waybill.plans.staging import write_records
from waybill.plans.star import APPLIED_LINES, append_deliveries
from waybill.plans.warehouse import build_warehouse, compute_control_totals
from waybill.reports.dashboard import SUMMARY_SECTION, flatten_document
from waybill.reports.star import pivot_star_facts, sales_by_attributes
from waybill.sources.exports import ParsedExport, number_records
from waybill.sources.feeds import feed_path, read_validated_feed, read_feed
from waybill.sources.scratch import resolve_output_folder
from waybill.sources.store import Snapshot, open_store

RAW_RECORDS = "raw_records"


def scan_raw_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return numbered raw records with string fields. Rejected files and overlong lines go to separate tables."""
    export = ParsedExport(read_feed(spark, folder, "export_lines"))
    with open_store(spark, output).draft() as draft:
        write_records(
            draft,
            RAW_RECORDS,
            export.judged_lines().drop("extra_cells"),
            export.refused_files(),
        )
    return number_records(draft.read(RAW_RECORDS))


def extract_to_staging(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the order lines: cast types, drop PII columns, and derive the delay, late flag and month."""
    return runs.run_extract(
        spark, feed_path(folder, "order_lines"), resolve_output_folder(spark, output)
    ).read(STAGING)


def daily_full_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the daily job on the raw files and return control totals for staging and the eight star schema tables."""
    root = resolve_output_folder(spark, output)
    # An empty result is safe in a temporary folder, where there is no existing star schema to overwrite.
    snapshot = runs.run_full_refresh(
        spark, feed_path(folder, "export_lines"), root, root, allow_empty=not output
    )
    return compute_control_totals(snapshot, (STAGING, *STAR_TABLES)).withColumnRenamed(
        "value_total", "measure_total"
    )


def _build_star_from_orders(
    spark: SparkSession, folder: str, output: str | None
) -> Snapshot:
    root = resolve_output_folder(spark, output)
    return runs.run_full_refresh(spark, feed_path(folder, "order_lines"), root, root)


def build_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from the order lines and return each line's three facts in one row."""
    keys = (
        "fact_id",
        "date_id",
        "customer_id",
        "product_id",
        "customer_key",
        "product_key",
    )
    facts = pivot_star_facts(_build_star_from_orders(spark, folder, output))
    return facts.select(
        *keys, "sales_value", "profit_value", "shipping_delay", "is_late"
    )


def star_sales_by_segment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and join its dimensions to aggregate sales by year, customer segment and department."""
    return sales_by_attributes(
        _build_star_from_orders(spark, folder, output), "year", "segment", "department"
    )


def append_daily_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from the order lines, append the nightly deliveries, and return the new facts."""
    store = _build_star_from_orders(spark, folder, output).store
    append_deliveries(read_validated_feed(spark, folder, "order_line_updates"), store)
    star = store.current()
    keys = ("line_no", "fact_id", "date_id", "customer_key", "product_key")
    facts = pivot_star_facts(star, star.read(APPLIED_LINES))
    return facts.select(*keys, "sales_value", "profit_value", "shipping_delay")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order timestamps with their calendar fields, keyed by first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), DATE)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct (customer, segment, location) rows, keyed by first occurrence. State comes from the order."""
    return build_dimension(read_clean_lines(spark, folder), CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct (category, product, department, price) rows, keyed by first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), PRODUCT)


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct (order region, customer country, order state) rows, keyed by first occurrence."""
    return build_dimension(read_clean_lines(spark, folder), GEOGRAPHY)


def dim_mode_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipping modes, regions and categories in the orders, each keyed by first occurrence."""
    return build_name_dimensions(read_clean_lines(spark, folder))


def resolve_lookup_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each clean line's mode, region and category ids from the lookup tables, or null where unmatched.

    Merged lookups under ``output`` take precedence over those in ``folder``.
    """
    merged_lookups = (
        read_merged_lookups(open_store(spark, output).current()) if output else {}
    )
    keyed_lines = join_lookup_keys(
        read_clean_lines(spark, folder),
        merged_lookups or open_warehouse(spark, folder).lookups(),
    )
    return keyed_lines.selectExpr(
        "line_no",
        "shipping_mode_id",
        "order_region_id",
        f"{CATEGORY.key} AS category_id",
    )


def merge_new_lookup_names(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge new names from the orders into the three lookup tables and return all their rows."""
    store = open_store(spark, output)
    merge_lookups(
        read_clean_lines(spark, folder), open_warehouse(spark, folder).lookups(), store
    )
    snapshot = store.current()
    return union_with_label(
        {
            t.file: snapshot.read(t.file).toDF("member_id", "member_name", "is_new")
            for t in LOOKUP_TABLES
        }
    )


def build_warehouse_from_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the warehouse from the order lines and return the union of its three fact tables."""
    store = runs.run_extract(
        spark, feed_path(folder, "order_lines"), resolve_output_folder(spark, output)
    ).store
    build_warehouse(store, store)
    warehouse = store.current()

    def read_with_common_schema(table: Table) -> DataFrame:
        key_exprs = (
            name if name in table.columns else f"bigint(NULL) AS {name}"
            for name in FOREIGN_KEYS
        )
        is_late_expr = (
            "is_late" if "is_late" in table.columns else "boolean(NULL) AS is_late"
        )
        facts = warehouse.read(table.name)
        return facts.selectExpr(
            f"{table.key} AS fact_id",
            *key_exprs,
            f"{table.measure} AS measure",
            is_late_expr,
        )

    return union_with_label(
        {table.name: read_with_common_schema(table) for table in FACT_TABLES}
    )


def orders_to_dashboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the order lines, build the warehouse, publish the dashboard, and return its KPIs."""
    root = resolve_output_folder(spark, output)
    site = runs.run_orders_to_dashboard(
        spark, feed_path(folder, "order_lines"), root, root, root
    )
    return site.read(DASHBOARD).select(f"{SUMMARY_SECTION}.*")


def _load_tables(
    spark: SparkSession, folder: str, output: str | None, *tables: Table
) -> Snapshot:
    return runs.run_load(
        spark, folder, resolve_output_folder(spark, output), tables=tables
    )


def warehouse_first_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the date and fact files into a new warehouse and return a report reconciling all source rows."""
    return build_load_report(
        _load_tables(spark, folder, output, *DATED_TABLES), DATED_TABLES
    )


def load_lookup_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the three lookup tables, preserving ids and whitespace and skipping names that are null or too long."""
    warehouse = _load_tables(spark, folder, output, *LOOKUP_TABLES)
    return union_name_dimensions(
        {dimension: warehouse.read(dimension.name) for dimension in NAME_DIMENSIONS}
    )


def load_dim_date(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the date file, preserving its ids and deriving the calendar fields of each valid date."""
    return _load_tables(spark, folder, output, DIM_DATE).read(DIM_DATE.name)


def load_fact_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load sales rows that have a value and a matching date, deduplicated by id."""
    return _load_tables(spark, folder, output, DIM_DATE, FACT_SALES).read(
        FACT_SALES.name
    )


def load_fact_profit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load profit rows that have a value and a matching date, deduplicated by id."""
    return _load_tables(spark, folder, output, DIM_DATE, FACT_PROFIT).read(
        FACT_PROFIT.name
    )


def load_fact_shipping(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load shipping rows that have a delay and a matching date, deduplicated by id and including the late flag."""
    return _load_tables(spark, folder, output, DIM_DATE, FACT_SHIPPING).read(
        FACT_SHIPPING.name
    )


def dashboard_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse if it is empty, publish the dashboard JSON, and return the flattened document."""
    root = resolve_output_folder(spark, output)
    return flatten_document(
        runs.run_dashboard(spark, folder, root, root).read(DASHBOARD)
    )


def upsert_corrected_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the exported order items and return the current version of each item."""
    store = open_store(spark, output)
    deliveries = read_validated_feed(spark, folder, "order_line_updates")
    corrections.initialize_current_lines(
        read_validated_feed(spark, folder, "order_lines"), store
    )
    corrections.merge_deliveries(deliveries, store)
    items = corrections.with_change_type(store.read(corrections.CURRENT_LINES))
    return items.select(ITEM_KEY, "change", *VERSION_COLUMNS).drop("order_month")


def restate_monthly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return stored monthly sales before and after merging the deliveries, flagging the restated months."""
    store = open_store(spark, output)
    deliveries = read_validated_feed(spark, folder, "order_line_updates")
    corrections.initialize_current_lines(
        read_validated_feed(spark, folder, "order_lines"), store
    )
    corrections.initialize_monthly_sales(store)
    before = store.read(corrections.MONTHLY_SALES).toDF(
        "order_month", "items_before", "sales_before"
    )
    restated_months = corrections.merge_deliveries(deliveries, store)
    after = store.read(corrections.MONTHLY_SALES).toDF(
        "order_month", "items_after", "sales_after"
    )
    months = before.join(after, "order_month", "full").fillna(0)
    was_restated = col("order_month").isin(restated_months).alias("restated")
    return months.select(
        "order_month",
        "items_before",
        "items_after",
        "sales_before",
        "sales_after",
        was_restated,
    )
