"""Drill-down queries for the prices underlying the catalog reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.functions.parsing import parse_price
from tallymark.operators.duplicates import count_by_key
from tallymark.plans.catalog import listings, price_list
from tallymark.sources.tables import PRICE_LIST, PRODUCT_LISTINGS


def shown_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string with its listing count and parsed value."""
    price_counts = count_by_key(
        PRODUCT_LISTINGS.read(spark, data_dir), col("final_price").alias("text")
    )
    return price_counts.withColumn("price", parse_price("text"))


def implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's list price, discount and calculated final price."""
    calculated_price = listings.discounted_price().alias("calculated_final_price")
    raw_listings = PRODUCT_LISTINGS.read(spark, data_dir)
    return raw_listings.select(
        "product_id", "initial_price", "discount", calculated_price
    )


def listing_prices_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate displayed catalog prices by category, for comparison with the price list."""
    cleaned = listings.clean_listings(
        PRODUCT_LISTINGS.read(spark, data_dir), ["category"]
    )
    return price_list.aggregate_prices_by_category(
        cleaned.withColumnRenamed("final_price", "price")
    )


def cleaned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned offers used in the per-category price aggregates."""
    return price_list.clean_offers(PRICE_LIST.read(spark, data_dir))


def discounted_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard discount to the price list, including incomplete and duplicate rows."""
    return price_list.with_discount(PRICE_LIST.read(spark, data_dir))
