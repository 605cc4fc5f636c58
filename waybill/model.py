"""Data model definitions: raw export columns, star schema dimensions and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps raw order export headers to internal column names.
EXPORT_HEADERS = {
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
    "Days for shipping (real)": "days_real",
    "Days for shipment (scheduled)": "days_scheduled",
    "Sales": "sales_amount",
    "Order Profit Per Order": "order_profit",
    "Customer Id": "customer_id",
    "Segment": "segment",
    "cust City": "cust_city",
    "order State": "order_state",
    "cust Country": "cust_country",
    "Category Name": "category_name",
    "Product Id": "product_id",
    "Department": "department",
    "Price": "price",
    "Shipping Mode": "shipping_mode",
    "Order Region": "order_region",
    "Customer Email": "customer_email",
    "Customer Password": "customer_password",
    "Customer Street": "customer_street",
    "Product Image": "product_image",
    "Product Description": "product_description",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Order Item Cardprod Id": "order_item_cardprod_id",
    "Order Item Id": "order_item_id",
    "Product Card Id": "product_card_id",
    "Order Customer Id": "order_customer_id",
}

# PII and unused export columns, dropped before staging.
DROPPED_COLUMNS = (
    "customer_email",
    "customer_password",
    "customer_street",
    "product_image",
    "product_description",
    "latitude",
    "longitude",
    "order_item_cardprod_id",
    "order_item_id",
    "product_card_id",
    "order_customer_id",
)

# Sort keys for lines from a single export, a directory of files and nightly deliveries.
# Jobs collapse the last two into one position column, since min() over a single number needs no sort.
EXPORT_ORDER = ("line_no",)
FILE_ORDER = ("file_name", "line_no")
DELIVERY_ORDER = ("received_at", "line_no")
POSITION_ORDER = ("position",)

# The staging table name, and the metadata key that records its sort columns.
STAGING = "staging"
STAGING_ORDER = "staging.order"
# Metadata key for the timestamp formats used to parse a store's order lines.
TIMESTAMP_FORMATS_KEY = "timestamp_formats"

MAX_NAME_LENGTH = 255
MAX_DATE_LENGTH = 100


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension derived from order lines. ``attributes`` maps line columns to dimension columns."""

    name: str
    key: str
    attributes: Mapping[str, str]


DATE = Dimension("dim_date", "date_id", {"order_ts": "date_time"})
CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    {
        "customer_id": "customer_id",
        "segment": "segment",
        "cust_city": "city",
        "order_state": "state",
        "cust_country": "country",
    },
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    {
        "category_name": "category_name",
        "product_id": "product_id",
        "department": "department",
        "price": "price",
    },
)
GEOGRAPHY = Dimension(
    "dim_geography",
    "geography_id",
    {"order_region": "region", "cust_country": "country", "order_state": "state"},
)
SHIPPING_MODE = Dimension(
    "dim_shipping_mode", "shipping_mode_id", {"shipping_mode": "shipping_mode_name"}
)
REGION = Dimension(
    "dim_order_region", "order_region_id", {"order_region": "order_region_name"}
)
CATEGORY = Dimension(
    "dim_category", "category_name_id", {"category_name": "category_name"}
)

STAR_DIMENSIONS = (DATE, CUSTOMER, PRODUCT, SHIPPING_MODE, GEOGRAPHY)
NAME_DIMENSIONS = (SHIPPING_MODE, REGION, CATEGORY)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table and its source load file. The first column is the primary key.

    ``file_names`` maps columns to their names in the load file, where they differ. ``references`` maps
    each foreign key to the referenced table.
    """

    name: str
    columns: Mapping[str, str]
    file: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, Table] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    measure: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def file_name(self, column: str) -> str:
        return self.file_names.get(column, column)


def _define_lookup_table(dimension: Dimension, file: str) -> Table:
    (name_column,) = dimension.attributes.values()
    return Table(
        dimension.name,
        {dimension.key: "bigint", name_column: "string"},
        file,
        max_lengths={name_column: MAX_NAME_LENGTH},
    )


def _define_fact_table(
    subject: str, measure: str, references: Mapping[str, Table], **flag_columns: str
) -> Table:
    key = f"{subject}_fact_id"
    return Table(
        f"fact_{subject}",
        {
            key: "bigint",
            **dict.fromkeys(references, "bigint"),
            measure: "double",
            **flag_columns,
        },
        f"{subject}_file",
        file_names={key: f"id_{subject}", "date_id": "id_date"},
        references=references,
        measure=measure,
    )


DIM_DATE = Table(
    DATE.name,
    {
        "date_id": "bigint",
        "date_time": "timestamp",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
    },
    "date_file",
    file_names={"date_id": "id_date"},
    max_lengths={"full_date": MAX_DATE_LENGTH},
)
DIM_SHIPPING_MODE = _define_lookup_table(SHIPPING_MODE, "mode_lookup")
DIM_ORDER_REGION = _define_lookup_table(REGION, "region_lookup")
DIM_CATEGORY = _define_lookup_table(CATEGORY, "category_lookup")

_SHIPMENT_KEYS = {
    "date_id": DIM_DATE,
    "shipping_mode_id": DIM_SHIPPING_MODE,
    "order_region_id": DIM_ORDER_REGION,
}
FOREIGN_KEYS = {**_SHIPMENT_KEYS, "category_id": DIM_CATEGORY}

FACT_SALES = _define_fact_table("sales", "sales_value", FOREIGN_KEYS)
FACT_PROFIT = _define_fact_table("profit", "profit_value", FOREIGN_KEYS)
FACT_SHIPPING = _define_fact_table(
    "shipping", "shipping_delay", _SHIPMENT_KEYS, is_late="boolean"
)

LOOKUP_TABLES = (DIM_SHIPPING_MODE, DIM_ORDER_REGION, DIM_CATEGORY)
DIMENSION_TABLES = (DIM_DATE, *LOOKUP_TABLES)
FACT_TABLES = (FACT_SALES, FACT_PROFIT, FACT_SHIPPING)
DATED_TABLES = (DIM_DATE, *FACT_TABLES)
WAREHOUSE_TABLES = (*DIMENSION_TABLES, *FACT_TABLES)
STAR_TABLES = tuple(table.name for table in (*STAR_DIMENSIONS, *FACT_TABLES))


@dataclass(frozen=True, eq=False)
class Metric:
    """A dashboard series: its fact table, its section in the dashboard document and its daily aggregation."""

    name: str
    table: Table
    section: str
    averaged: bool = False


SALES = Metric("sales", FACT_SALES, "sales_prediction")
PROFIT = Metric("profit", FACT_PROFIT, "profit_prediction")
DELAY = Metric("delay", FACT_SHIPPING, "shipping_delay_prediction", averaged=True)
METRICS = (SALES, PROFIT, DELAY)
