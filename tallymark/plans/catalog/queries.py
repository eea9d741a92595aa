"""Catalog reports over a directory containing the product listings."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import profiling
from tallymark.plans.catalog import attributes, listings
from tallymark.sources.lake import Lake
from tallymark.sources.tables import PRODUCT_LISTINGS


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw catalog's shape, column types and missing values."""
    return profiling.column_profile(PRODUCT_LISTINGS.read_as_stored(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact statistics and quartiles for the cleaned ratings, prices and discounts."""
    cleaned = listings.clean_listings(
        PRODUCT_LISTINGS.read(spark, data_dir), ["rating"]
    )
    return profiling.describe(cleaned, ["rating", "final_price", "discount"])


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listing's displayed price is consistent with its discount."""
    return listings.check_prices(PRODUCT_LISTINGS.read(spark, data_dir))


def catalog_attributes(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Extract product attributes from the listings' JSON columns, then write and return them."""
    return attributes.write_attributes(
        Lake.at(spark, base), PRODUCT_LISTINGS.read(spark, data_dir)
    )
