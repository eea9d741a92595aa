"""Report queries over a directory containing web shop orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallymark.operators.skew import salted_sort
from tallymark.plans.shop import orders, segments
from tallymark.sources.csv_files import write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import SHOP_ORDERS


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_orders(SHOP_ORDERS.read(spark, data_dir))


def order_cleaning(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the cleaned orders to CSV and return them."""
    return write_csv(
        _load_cleaned_orders(spark, data_dir),
        Lake.at(spark, base).path(orders.CLEANED_ORDERS_TABLE),
    )


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per customer."""
    return orders.aggregate_customer_spend(_load_cleaned_orders(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product in descending order."""
    revenue = orders.aggregate_product_revenue(_load_cleaned_orders(spark, data_dir))
    return salted_sort(revenue, desc("revenue"))


def product_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and month-over-month change per product."""
    return orders.compute_revenue_trend(_load_cleaned_orders(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers who ordered in each month."""
    return orders.count_monthly_active_customers(SHOP_ORDERS.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-order cohort."""
    return segments.compute_cohort_retention(SHOP_ORDERS.read(spark, data_dir))


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into spend quartiles."""
    return segments.compute_spend_quartiles(_load_cleaned_orders(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four k-means clusters by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers(_load_cleaned_orders(spark, data_dir))
