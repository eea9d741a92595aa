"""Clean raw product listings and validate their prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallymark.functions.arithmetic import exceeds_tolerance
from tallymark.functions.parsing import parse_price
from tallymark.operators.cleaning import blanks_to_null
from tallymark.operators.duplicates import select_from_distinct
from tallymark.sources.csv_files import read_csv, write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import PRODUCT_LISTINGS

CATALOG_TABLE = "catalog/listings"

# Allowed deviation of the displayed price, as a fraction of the calculated discounted price.
PRICE_TOLERANCE = 0.02

_PRICE_COLUMNS = ("initial_price", "discount", "final_price")


def discounted_price() -> Column:
    """Return the list price after applying the percentage discount."""
    list_price = col("initial_price")
    return list_price - list_price * col("discount") / 100


def with_prices(listings: DataFrame) -> DataFrame:
    """Parse ``final_price`` as a number and add the price calculated from the discount."""
    return listings.withColumns(
        {
            "final_price": parse_price("final_price"),
            "calculated_final_price": discounted_price(),
        }
    )


def clean_listings(
    listings: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate listings and add their parsed and calculated prices.

    Deduplication compares all columns before prices are parsed. Pass the ``columns`` needed
    besides the prices to keep long text columns out of the shuffle.
    """
    df = blanks_to_null(listings)
    if columns is None:
        return with_prices(df.distinct())
    return with_prices(select_from_distinct(df, [*columns, *_PRICE_COLUMNS]))


def export_catalog(lake: Lake, path: str, multiline: bool = True) -> DataFrame:
    """Clean the listings in CSV files, overwrite the CSV catalog with them, and return it."""
    raw_listings = read_csv(lake.spark, path, PRODUCT_LISTINGS.types, multiline)
    return write_csv(clean_listings(raw_listings), lake.path(CATALOG_TABLE))


def check_prices(listings: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Compare each distinct listing's displayed price with its calculated discounted price."""
    displayed_price = col("final_price")
    calculated_price = col("calculated_final_price")
    status = (
        when(displayed_price.isNull() | calculated_price.isNull(), "unknown")
        .when(
            ~exceeds_tolerance(displayed_price, calculated_price, tolerance), "matches"
        )
        .when(displayed_price == col("initial_price"), "discount_not_applied")
        .otherwise("differs")
    )
    cleaned = clean_listings(listings, ["product_id"])
    return cleaned.select(
        "product_id",
        "initial_price",
        displayed_price,
        calculated_price,
        status.alias("verdict"),
    )
