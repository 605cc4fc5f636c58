"""Market basket analysis. An order is the set of lines with the same customer and order timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, count, expr, lit, max_by, struct

from waybill.operators.joins import join_lookups
from waybill.sources.scratch import materialize_to_parquet

_ORDER_KEY = ["customer_id", "order_time"]
PRODUCTS_PER_BLOCK = 512


def _generate_product_pairs(items: DataFrame) -> DataFrame:
    """Generate each order's product pairs ``(a, b)``, hashing large orders into blocks to spread work across tasks."""
    hashed_items = items.withColumn(
        "block", expr("pmod(xxhash64(product_id), n_blocks)")
    )
    blocks = hashed_items.groupBy(*_ORDER_KEY, "n_blocks", "block").agg(
        collect_list("product").alias("products")
    )
    left_blocks = blocks.withColumn(
        "partner", expr("explode(sequence(0, n_blocks - 1))")
    ).drop("n_blocks")
    right_blocks = left_blocks.selectExpr(
        *_ORDER_KEY, "partner AS block", "block AS partner", "products AS others"
    )
    joined = left_blocks.join(
        right_blocks, [*_ORDER_KEY, "block", "partner"]
    ).selectExpr("explode(products) AS a", "others")
    return joined.selectExpr("a", "explode(others) AS b").filter("a.id < b.id")


def find_co_purchased_products(lines: DataFrame) -> DataFrame:
    """Return product pairs that occur in at least two orders, with their ``lift``.

    The number of pairs is quadratic in order size, so the largest order is excluded from pair generation. Any
    qualifying pair also occurs in another order, and its count is incremented if the largest contains both products.
    """
    valid_lines = lines.selectExpr(
        "customer_id", "unix_micros(order_ts) AS order_time", "product_id"
    ).dropna()
    items = materialize_to_parquet(valid_lines.distinct())
    orders = materialize_to_parquet(items.groupBy(*_ORDER_KEY).count())
    n_orders, largest_order_key = orders.agg(
        count("*"), max_by(array(*_ORDER_KEY), "count")
    ).first()
    in_largest_order = array(*_ORDER_KEY) == lit(largest_order_key).cast(
        "array<bigint>"
    )

    product_stats = struct(
        expr("product_id AS id"),
        expr("count(*) AS n"),
        F.max(in_largest_order).alias("in_largest"),
    )
    products = (
        items.groupBy("product_id")
        .agg(product_stats.alias("product"))
        .filter("product.n >= 2")
    )
    large_orders = orders.selectExpr(
        *_ORDER_KEY, f"ceil(count / {PRODUCTS_PER_BLOCK}) AS n_blocks"
    ).filter("n_blocks > 1")
    remaining_items = join_lookups(
        items.filter(~in_largest_order),
        [
            (products, ["product_id"]),
            (materialize_to_parquet(large_orders), _ORDER_KEY),
        ],
    )
    pairs = _generate_product_pairs(
        remaining_items.filter("product IS NOT NULL").fillna(1, "n_blocks")
    ).selectExpr(
        "a.id AS product_a",
        "b.id AS product_b",
        "a.n AS orders_a",
        "b.n AS orders_b",
        "int(a.in_largest AND b.in_largest) AS in_largest",
    )
    pair_counts = (
        pairs.groupBy(*pairs.columns)
        .agg(expr("count(*) + in_largest AS n_orders"))
        .filter("n_orders >= 2")
    )
    lift = f"double(n_orders) * {n_orders} / orders_a / orders_b AS lift"
    return pair_counts.selectExpr(
        "product_a", "product_b", "n_orders", "orders_a", "orders_b", lift
    )
