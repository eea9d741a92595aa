"""Clean a flat list of offers and aggregate it by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymark.functions.arithmetic import exact_mean
from tallymark.operators.cleaning import blanks_to_null
from tallymark.sources.csv_files import read_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import PRICE_LIST

OFFERS_TABLE = "catalog/offers"

# Price multiplier for the standard discount.
DISCOUNT_FACTOR = 0.9


def with_discount(offers: DataFrame, factor: float = DISCOUNT_FACTOR) -> DataFrame:
    """Add each offer's ``discount_price``."""
    return offers.withColumn("discount_price", col("price") * factor)


def clean_offers(price_list: DataFrame, factor: float = DISCOUNT_FACTOR) -> DataFrame:
    """Drop incomplete and duplicate offers, rename ``item`` to ``product`` and add the discount."""
    offers = blanks_to_null(price_list).dropna().distinct()
    return with_discount(offers.withColumnRenamed("item", "product"), factor)


def aggregate_prices_by_category(offers: DataFrame) -> DataFrame:
    """Return the offer count and the mean, min and max undiscounted price per category."""
    return offers.groupBy("category").agg(
        count("*").alias("total_items"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def run_price_report(lake: Lake, path: str, multiline: bool = True) -> DataFrame:
    """Overwrite the cleaned offers table from CSV files and return price statistics by category."""
    price_list = read_csv(lake.spark, path, PRICE_LIST.types, multiline)
    return aggregate_prices_by_category(
        lake.replace(OFFERS_TABLE, clean_offers(price_list))
    )
