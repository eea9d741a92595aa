"""Drill-down queries for the web shop reports, showing the effect of each cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.arithmetic import money_sum
from tallymark.functions.columns import month_start
from tallymark.operators.profiling import column_profile
from tallymark.plans.shop import orders
from tallymark.sources.tables import SHOP_ORDERS


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw orders."""
    return column_profile(SHOP_ORDERS.read(spark, data_dir)).select(
        "column_name", "missing_count"
    )


def orders_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with missing quantities and prices filled with 0."""
    return orders.fill_missing_with_zero(SHOP_ORDERS.read(spark, data_dir))


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with exact duplicates removed."""
    return SHOP_ORDERS.read(spark, data_dir).distinct()


def delivered_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with ``total_amount``, which is null when it cannot be computed."""
    return orders.with_amount(SHOP_ORDERS.read(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from the cleaned orders."""
    cleaned_orders = orders.clean_orders(SHOP_ORDERS.read(spark, data_dir))
    revenue = money_sum("total_amount").alias("revenue")
    return cleaned_orders.groupBy(month_start("order_date").alias("month")).agg(revenue)
