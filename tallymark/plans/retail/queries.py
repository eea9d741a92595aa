"""Retail report queries over a directory containing the denormalized order line export."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import profiling
from tallymark.operators.reports import union_with_label
from tallymark.operators.sketches import column_cardinality
from tallymark.operators.validation import validate
from tallymark.plans.retail import dimensions, overview
from tallymark.plans.retail.reports import SalesReports
from tallymark.plans.retail.star import Star
from tallymark.sources.csv_files import write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import STORE_LINES

# Source row order, with tiebreakers for duplicate row IDs.
LINE_SORT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "sales",
)


def _load_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.split(STORE_LINES.read(spark, data_dir))


def _load_reports(spark: SparkSession, data_dir: str) -> SalesReports:
    return SalesReports(_load_star(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pass/fail schema, size, null and duplicate checks on the retail export."""
    return validate(
        STORE_LINES.read_as_stored(spark, data_dir), STORE_LINES.columns, "row_id"
    )


def head_tail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the retail export."""
    lines = STORE_LINES.read(spark, data_dir).select(*LINE_SORT_COLUMNS)
    previews = {
        "head": profiling.head(lines, LINE_SORT_COLUMNS),
        "tail": profiling.tail(lines, LINE_SORT_COLUMNS),
    }
    return union_with_label("side", previews)


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent customers, products, cities, sub-categories and shipping modes."""
    columns = ("customer_id", "product_id", "city", "sub_category", "ship_mode")
    return profiling.most_frequent(STORE_LINES.read(spark, data_dir), columns)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidate keys."""
    return column_cardinality(STORE_LINES.read(spark, data_dir))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that were entered or exported more than once."""
    return overview.find_duplicate_lines(STORE_LINES.read(spark, data_dir))


def filtered_extracts(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the West, Furniture and Technology extracts and return their row counts and sales."""
    return overview.write_extracts(
        Lake.at(spark, base), STORE_LINES.read(spark, data_dir)
    )


def store_cleaning(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the West region's cleaned order lines to CSV and return them."""
    cleaned = overview.clean_lines(
        STORE_LINES.read(spark, data_dir), overview.EXTRACT_FILTERS["west"]
    )
    return write_csv(cleaned, Lake.at(spark, base).path("cleaned_lines"))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar month."""
    return overview.aggregate_monthly_sales(STORE_LINES.read(spark, data_dir))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin per category."""
    return overview.aggregate_margins(STORE_LINES.read(spark, data_dir), "category")


def sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category and sub-category, pivoted on region."""
    return overview.pivot_sales_by_region(
        STORE_LINES.read(spark, data_dir), ["category", "sub_category"]
    )


def normalize_star(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the customer, product and order line tables and profile their keys."""
    return _load_star(spark, data_dir).store(Lake.at(spark, base)).describe()


def dimension_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys that inflate reported sales through join fan-out."""
    return _load_star(spark, data_dir).fanout()


def unique_key_dimensions(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the customer and product dimensions, deduplicated by ID, and return the customers."""
    raw_lines = STORE_LINES.read(spark, data_dir)
    customers, _ = dimensions.write_current_dimensions(Lake.at(spark, base), raw_lines)
    return customers


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with current customer and product attributes."""
    return dimensions.enrich_order_lines(STORE_LINES.read(spark, data_dir))


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, sales and profit per customer."""
    return _load_reports(spark, data_dir).customer_sales_summary()


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest sales."""
    return _load_reports(spark, data_dir).top_customers()


def bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the lowest sales."""
    return _load_reports(spark, data_dir).bottom_customers()


def largest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty customers by maximum order value."""
    return _load_reports(spark, data_dir).largest_order_per_customer()


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exactly one order."""
    return _load_reports(spark, data_dir).single_order_customers()


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average sales."""
    return _load_reports(spark, data_dir).customers_above_average()


def above_average_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average sales and their difference from the mean."""
    return _load_reports(spark, data_dir).above_average_margin()


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales, including their attributes, order count and profit."""
    return _load_reports(spark, data_dir).customer_leaderboard()


def customer_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rank and dense rank by sales."""
    return _load_reports(spark, data_dir).customer_sales_rank()


def customer_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales within each region."""
    return _load_reports(spark, data_dir).customer_region_rank()


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product by sales in each category, including ties."""
    return _load_reports(spark, data_dir).top_product_per_category()


def sales_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's sales to the mean across all lines."""
    return _load_reports(spark, data_dir).sales_vs_average()


def customer_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each customer's order lines by descending sales."""
    return _load_reports(spark, data_dir).customer_order_ranking()
