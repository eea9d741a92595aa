"""Summaries and extracts of the raw export, including duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tallymark.functions.arithmetic import (
    money_mean,
    money_sum,
    money_multiply,
    percentage,
)
from tallymark.functions.columns import explode_records, month_start
from tallymark.plans.retail.star import TABLE_COLUMNS
from tallymark.sources.lake import Lake

REGIONS = ("West", "East", "Central", "South")

# SQL filter condition for each default extract.
EXTRACT_FILTERS = {
    "west": "region = 'West'",
    "furniture": "category = 'Furniture'",
    "technology": "category = 'Technology'",
}

MEASURES = ("sales", "quantity", "discount", "profit")
CLEAN_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "category",
    *MEASURES,
)


def aggregate_monthly_sales(df: DataFrame) -> DataFrame:
    """Aggregate row count and sales by month, sorted chronologically with nulls last."""
    return (
        df.groupBy(month_start("order_date").alias("month"))
        .agg(count("*").alias("row_count"), money_sum("sales").alias("total_sales"))
        .orderBy(asc_nulls_last("month"))
    )


def aggregate_margins(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate row count, sales, profit and margin by ``keys``."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        percentage(money_sum("profit"), money_sum("sales")).alias("margin_pct"),
    )


def pivot_sales_by_region(
    df: DataFrame, keys: Sequence[str], regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Sum sales by ``keys``, with one column per listed region and ``other_regions`` for the rest."""
    region_columns = {region: region.lower() for region in regions}
    pivot_column = coalesce(
        *(
            when(col("region") == region, name)
            for region, name in region_columns.items()
        ),
        lit("other_regions"),
    )
    return (
        df.withColumn("heading", pivot_column)
        .groupBy(*keys)
        .pivot("heading", [*region_columns.values(), "other_regions"])
        .agg(money_sum("sales"))
    )


def write_extracts(
    lake: Lake, df: DataFrame, extract_filters: Mapping[str, str] = EXTRACT_FILTERS
) -> DataFrame:
    """Overwrite each extract table and return row counts and sales per extract and overall."""
    lake.replace_all(
        {
            f"retail/extracts/{name}": df.filter(condition)
            for name, condition in extract_filters.items()
        }
    )
    filters = {"all": "true", **extract_filters}
    totals = df.agg(array(*map(_conditional_totals, filters.values())).alias("totals"))
    labeled_totals = explode_records(
        {"selection": name, "totals": totals.totals[i]}
        for i, name in enumerate(filters)
    )
    return totals.select(labeled_totals).select("selection", "totals.*")


def _conditional_totals(condition: str) -> Column:
    sales = when(expr(condition), col("sales"))
    return struct(
        count_if(expr(condition)).alias("row_count"),
        money_sum(sales).alias("total_sales"),
        money_mean(sales).cast("double").alias("avg_sales"),
    )


def clean_lines(
    df: DataFrame,
    condition: Column | str = "true",
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Filter rows, select ``columns``, deduplicate and add ``total_amount`` (sales times quantity).

    Null measures are filled with 0 first, so rows that differ only by null vs. 0 are duplicates.
    """
    cleaned = df.fillna(0, list(MEASURES)).filter(condition).select(*columns).distinct()
    return cleaned.withColumn("total_amount", money_multiply("sales", "quantity"))


def find_duplicate_lines(df: DataFrame) -> DataFrame:
    """Return duplicate order lines and the amount by which they inflate sales.

    A single distinct row ID indicates a duplicate export; several indicate duplicate data entry.
    """
    return (
        df.groupBy(*TABLE_COLUMNS["orders"])
        .agg(
            count("*").alias("row_count"),
            count_distinct("row_id").alias("distinct_row_ids"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(col("row_count") > 1)
        .select(
            "order_id",
            "product_id",
            "sales",
            "row_count",
            "distinct_row_ids",
            "first_row_id",
        )
        .withColumn("surplus_sales", money_multiply("sales", col("row_count") - 1))
    )
