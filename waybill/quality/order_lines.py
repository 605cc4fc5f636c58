"""Order line quality checks: data that cleaning silently drops, and duplicates or errors it does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    regexp_replace,
    struct,
    trim,
    unix_seconds,
    when,
)

from waybill.operators.cleaning import (
    HAS_VALID_DATES,
    PARSED_COLUMN_MAP,
    stage_lines,
    normalize_export_columns,
    drop_excluded_columns,
)
from waybill.operators.columns import union_with_label
from waybill.operators.joins import join_lookup
from waybill.operators.versions import ITEM_KEY, VERSION_COLUMNS
from waybill.sources.scratch import checkpoint_dataframe, materialize_to_parquet

SECONDS_PER_DAY = 86_400
NAME_COLUMNS = (
    "segment",
    "cust_city",
    "order_state",
    "cust_country",
    "category_name",
    "department",
    "shipping_mode",
    "order_region",
)


def _stage_with_raw_values(raw_df: DataFrame) -> DataFrame:
    """Stage the lines, keeping their unparsed non-PII values in the ``raw`` struct."""
    raw_struct = struct(
        *(f"`{name}`" for name in drop_excluded_columns(raw_df).columns)
    )
    return stage_lines(normalize_export_columns(raw_df).withColumn("raw", raw_struct))


def find_invalid_values(raw_df: DataFrame) -> DataFrame:
    """Return each missing or unparseable date, day count and amount, and whether its line is dropped."""
    stack_args = ", ".join(
        f"'{raw_col}', raw.{raw_col}, {parsed_col} IS NULL"
        for raw_col, parsed_col in PARSED_COLUMN_MAP.items()
    )
    parse_results = _stage_with_raw_values(raw_df).selectExpr(
        "line_no",
        f"NOT ({HAS_VALID_DATES}) AS line_dropped",
        f"stack({len(PARSED_COLUMN_MAP)}, {stack_args}) AS (column_name, raw_value, failed)",
    )
    problem = "IF(raw_value IS NULL, 'missing', 'invalid') AS problem"
    return parse_results.filter("failed").selectExpr(
        "line_no", "column_name", "raw_value", problem, "line_dropped"
    )


def dropped_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw non-PII values of lines excluded from all fact tables because they lack valid dates."""
    return (
        _stage_with_raw_values(raw_df)
        .filter(f"NOT ({HAS_VALID_DATES})")
        .select("raw.*")
    )


def find_duplicate_items(lines: DataFrame) -> DataFrame:
    """Return order items on multiple clean lines, with their variant count and the sales of all but the last line.

    Duplicates are rare, so a count over few columns finds them first, and only their lines are compared.
    """
    lines = lines.filter(f"{ITEM_KEY} IS NOT NULL")
    item_counts = lines.groupBy(ITEM_KEY).agg(
        count("*").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    duplicates = join_lookup(
        lines, materialize_to_parquet(item_counts.filter("n_lines > 1")), [ITEM_KEY]
    ).filter("n_lines IS NOT NULL")
    summary = duplicates.groupBy(*item_counts.columns).agg(
        expr(
            "count(DISTINCT struct(order_ts, sales_value, profit_value, shipping_delay)) AS n_variants"
        ),
        expr(
            "coalesce(sum(IF(line_no < last_line_no, sales_value, 0)), 0) AS excess_sales"
        ),
    )
    return summary.select(
        ITEM_KEY,
        "n_lines",
        "n_variants",
        "first_line_no",
        "last_line_no",
        "excess_sales",
    )


def reconcile_monthly_totals(staged_lines: DataFrame) -> DataFrame:
    """Reconcile line counts and sales by order month across the export, the star schema and the warehouse."""
    lines = staged_lines.selectExpr("*", f"{HAS_VALID_DATES} AS clean")
    return lines.groupBy("order_month").agg(
        count("*").alias("raw_lines"),
        expr("count_if(NOT clean) AS dropped_lines"),
        expr("count_if(clean) AS star_facts"),
        expr("count(sales_value) FILTER (WHERE clean) AS sales_facts"),
        expr("count(profit_value) FILTER (WHERE clean) AS profit_facts"),
        expr("count(shipping_delay) FILTER (WHERE clean) AS shipping_facts"),
        expr("coalesce(sum(sales_value) FILTER (WHERE NOT clean), 0) AS dropped_sales"),
        expr("coalesce(sum(sales_value) FILTER (WHERE clean), 0) AS kept_sales"),
    )


def find_inconsistent_shipments(lines: DataFrame) -> DataFrame:
    """Return clean lines shipped before the order, or whose elapsed time and ``days_real`` differ by a day or more.

    The shipping delay is derived only from the day counts, so these errors would otherwise go undetected.
    """
    days_elapsed = (
        unix_seconds("shipping_ts") - unix_seconds("order_ts")
    ) / SECONDS_PER_DAY
    problem = when(days_elapsed < 0, "ships_before_order").when(
        F.abs(days_elapsed - col("days_real")) >= 1, "days_disagree"
    )
    checked_lines = lines.select(
        "line_no",
        "days_real",
        days_elapsed.alias("days_elapsed"),
        problem.alias("problem"),
    )
    return checked_lines.filter("problem IS NOT NULL")


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return case, spacing and Unicode variants of a more frequent name, which create duplicate dimension members."""
    spelling_counts = (
        lines.unpivot([], list(NAME_COLUMNS), "column_name", "name")
        .filter("name IS NOT NULL")
        .groupBy("column_name", "name")
        .agg(count("*").alias("n_lines"))
    )
    normalized_name = collate(trim(regexp_replace("name", " +", " ")), "UNICODE_CI")
    frequency_window = Window.partitionBy("column_name", normalized_name).orderBy(
        desc("n_lines"), "name"
    )
    return spelling_counts.withColumn(
        "usual_name", first("name").over(frequency_window)
    ).filter("name != usual_name")


def delivery_contents(versions: DataFrame) -> DataFrame:
    """Count the new items, corrections and resends of previously seen values in each delivery.

    Deliveries carry no change type. Counting the first occurrence of each item, and of each of its
    distinct sets of values, gives the breakdown without sorting any item's versions.
    """
    value_columns = [
        name
        for name in VERSION_COLUMNS
        if name not in ("received_at", "source_line_no")
    ]
    arrival = struct("received_at").alias("arrival")
    variants = checkpoint_dataframe(
        versions.groupBy(ITEM_KEY, *value_columns).agg(F.min(arrival).alias("arrival"))
    )
    arrivals_by_grain = {
        "line": versions.filter("received_at IS NOT NULL").select(arrival),
        "variant": variants.select("arrival"),
        "item": variants.groupBy(ITEM_KEY)
        .agg(F.min("arrival").alias("arrival"))
        .select("arrival"),
    }
    n_lines, n_variants, n_items = (
        count_if(col("first_of") == grain) for grain in arrivals_by_grain
    )
    return (
        union_with_label(arrivals_by_grain, "first_of")
        .filter("arrival.received_at IS NOT NULL")
        .groupBy("arrival.received_at")
        .agg(
            n_lines.alias("n_lines"),
            n_items.alias("new_items"),
            (n_variants - n_items).alias("corrections"),
            (n_lines - n_variants).alias("resends"),
        )
    )
