"""Cleaning steps and standard reports for web shop orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    date_format,
    lag,
    try_divide,
    when,
)

from tallymark.functions.arithmetic import MONEY_TYPE, money_sum, money_multiply
from tallymark.functions.columns import month_start
from tallymark.operators.reports import union_with_label
from tallymark.sources.csv_files import read_csv, write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import SHOP_ORDERS

CLEANED_ORDERS_TABLE = "shop/cleaned_orders"


def with_amount(orders: DataFrame) -> DataFrame:
    """Add ``total_amount``: quantity times price, negative for returns."""
    return orders.withColumn("total_amount", money_multiply("price", "quantity"))


def fill_missing_with_zero(orders: DataFrame) -> DataFrame:
    """Fill missing quantities and prices with 0."""
    return orders.fillna(0, ["quantity", "price"])


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders and add ``total_amount``. Null quantities and prices are set to 0 first."""
    return with_amount(
        fill_missing_with_zero(orders.select(*SHOP_ORDERS.columns)).distinct()
    )


def aggregate_customer_spend(cleaned_orders: DataFrame) -> DataFrame:
    """Compute ``total_spend`` per customer. Orders with a null customer form one group."""
    return cleaned_orders.groupBy("customer").agg(
        money_sum("total_amount").alias("total_spend")
    )


def aggregate_product_revenue(cleaned_orders: DataFrame) -> DataFrame:
    """Compute ``revenue`` per product. Orders with a null product form one group."""
    return cleaned_orders.groupBy("product").agg(
        money_sum("total_amount").alias("revenue")
    )


def count_monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Count distinct customers per month. Orders with a null date form their own group."""
    active_customers = count_distinct("customer").alias("active_customers")
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        active_customers
    )


def compute_revenue_trend(cleaned_orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per product and its percent change from the previous calendar month."""
    monthly_revenue = (
        cleaned_orders.dropna(subset=["product", "order_date"])
        .groupBy("product", month_start("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    product_window = Window.partitionBy("product").orderBy("month")
    is_consecutive_month = lag("month").over(product_window) == add_months("month", -1)
    previous_revenue = col("previous_revenue")
    change = (col("revenue") - previous_revenue).cast("double")
    return monthly_revenue.withColumn(
        "previous_revenue",
        when(is_consecutive_month, lag("revenue").over(product_window)),
    ).withColumn("change_pct", try_divide(100 * change, F.abs(previous_revenue)))


def run_analytics(lake: Lake, path: str, multiline: bool = True) -> DataFrame:
    """Clean a CSV export, write it to CSV and build three reports from the written orders."""
    raw_orders = read_csv(lake.spark, path, SHOP_ORDERS.types, multiline)
    cleaned_orders = write_csv(
        clean_orders(raw_orders), lake.path(CLEANED_ORDERS_TABLE)
    )
    active_customers = count_monthly_active_customers(cleaned_orders).select(
        date_format("month", "yyyy-MM"), col("active_customers").cast(MONEY_TYPE)
    )
    reports = {
        "customer_spend": aggregate_customer_spend(cleaned_orders),
        "product_revenue": aggregate_product_revenue(cleaned_orders),
        "active_customers": active_customers,
    }
    return union_with_label(
        "report", {name: df.toDF("label", "value") for name, df in reports.items()}
    )
