"""Load the denormalized CSV export into a typed staging table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallymark.functions.arithmetic import money_sum
from tallymark.operators.validation import first_overlong_column
from tallymark.sources.csv_files import read_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import STORE_LINES

STAGING_TABLE = "retail/staging"

# Maximum length, in characters, of each string column in the staging table.
MAX_COLUMN_LENGTHS = {
    "order_id": 20,
    "ship_mode": 50,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 50,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 10,
    "region": 20,
    "product_id": 20,
    "category": 50,
    "sub_category": 50,
    "product_name": 255,
}


class StagingResult(NamedTuple):
    """Loaded and rejected rows from a staging load. Rejected rows include ``overlong_column``."""

    loaded: DataFrame
    rejected: DataFrame

    def describe(self) -> DataFrame:
        """Summarize row count, sales and date range by outcome: ``loaded`` or the overlong column."""
        df = self.loaded.unionByName(self.rejected, allowMissingColumns=True)
        return df.groupBy(
            coalesce("overlong_column", lit("loaded")).alias("outcome")
        ).agg(
            count("*").alias("row_count"),
            money_sum("sales").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )


def load_export(lake: Lake, path: str, multiline: bool = True) -> StagingResult:
    """Overwrite the staging table from CSV. Rows with overlong values are rejected, not truncated."""
    raw_lines = read_csv(lake.spark, path, STORE_LINES.types, multiline).select(
        *STORE_LINES.columns
    )
    df = raw_lines.withColumn(
        "overlong_column", first_overlong_column(raw_lines.columns, MAX_COLUMN_LENGTHS)
    )
    is_valid = col("overlong_column").isNull()
    loaded, rejected = lake.replace_pair(
        STAGING_TABLE, df, is_valid, ("loaded", "rejected")
    )
    return StagingResult(loaded.drop("overlong_column"), rejected)
