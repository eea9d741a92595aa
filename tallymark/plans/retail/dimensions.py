"""Dimension tables deduplicated to one row per id, so that joins don't fan out sales rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tallymark.functions.arithmetic import money_multiply
from tallymark.functions.preference import preferred_row, recency_key, smallest
from tallymark.operators.skew import skew_join
from tallymark.plans.retail.star import Star
from tallymark.sources.lake import Lake

CURRENT_CUSTOMERS_TABLE = "retail/current_customers"
CURRENT_PRODUCTS_TABLE = "retail/current_products"


def current_customers(export: DataFrame) -> DataFrame:
    """Return each customer's latest attributes and the number of distinct ``variants``."""
    attributes = ("customer_name", "segment", "region", "city", "state", "country")
    return _build_current_dimension(export, "customer_id", attributes)


def current_products(export: DataFrame) -> DataFrame:
    """Return each product's latest attributes and the number of distinct ``variants``."""
    return _build_current_dimension(
        export, "product_id", ("product_name", "category", "sub_category")
    )


def _build_current_dimension(
    export: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    latest_record = preferred_row(
        attributes, -col("last_seen"), *map(smallest, attributes)
    )
    return (
        export.dropna(subset=key)
        .groupBy(key, *attributes)
        .agg(F.max(recency_key("order_date", "row_id")).alias("last_seen"))
        .groupBy(key)
        .agg(latest_record.alias("newest"), count("*").alias("variants"))
        .select(key, "newest.*", "variants")
    )


def write_current_dimensions(lake: Lake, export: DataFrame) -> list[DataFrame]:
    """Overwrite the current customer and product dimension tables and return both."""
    return lake.replace_all(
        {
            CURRENT_CUSTOMERS_TABLE: current_customers(export),
            CURRENT_PRODUCTS_TABLE: current_products(export),
        }
    )


def build_deduplicated_star(export: DataFrame) -> Star:
    """Build a star schema with the current dimensions, so that reports count each sale once."""
    return replace(
        Star.split(export),
        customers=current_customers(export).drop("variants"),
        products=current_products(export).drop("variants"),
    )


def enrich_order_lines(export: DataFrame) -> DataFrame:
    """Enrich order lines with current dimension attributes, total amount and days to ship.

    Lines without a customer id or product id are dropped.
    """
    star = build_deduplicated_star(export)
    order_lines = star.orders.select(
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "product_id",
        "sales",
        "quantity",
    )
    customers = star.customers.select(
        "customer_id", "customer_name", "segment", "region"
    )
    products = star.products.select("product_id", "product_name", "category")
    order_lines = skew_join(order_lines, customers, "customer_id", probe=export)
    order_lines = skew_join(order_lines, products, "product_id", probe=export)
    return order_lines.withColumns(
        {
            "total_amount": money_multiply("sales", "quantity"),
            "ship_days": datediff("ship_date", "order_date"),
        }
    ).drop("ship_date")
