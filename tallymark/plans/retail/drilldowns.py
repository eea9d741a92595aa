"""Drill-down queries for the retail reports. Aggregates count each order line exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tallymark.functions.arithmetic import MONEY_TYPE, money_mean, money_sum, percentage
from tallymark.operators import profiling
from tallymark.operators.ranking import top_per_group, with_ranks, with_row_numbers
from tallymark.operators.skew import salted_sort
from tallymark.plans.retail import dimensions, overview, reports
from tallymark.plans.retail.queries import LINE_SORT_COLUMNS
from tallymark.plans.retail.star import Star
from tallymark.sources.lake import Lake
from tallymark.sources.tables import STORE_LINES


def _load_star(spark: SparkSession, data_dir: str) -> Star:
    return dimensions.build_deduplicated_star(STORE_LINES.read(spark, data_dir))


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _load_star(spark, data_dir)
    return star.customers.join(
        reports.aggregate_totals(star.orders, "customer_id"), "customer_id"
    )


def _load_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _load_star(spark, data_dir)
    product_totals = reports.aggregate_totals(star.orders, "product_id").drop(
        "total_orders"
    )
    return star.products.join(product_totals, "product_id")


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the retail export's shape, column types and missing values."""
    return profiling.column_profile(STORE_LINES.read_as_stored(spark, data_dir))


def lines_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail export's order lines in source order."""
    lines = STORE_LINES.read(spark, data_dir).select(*LINE_SORT_COLUMNS)
    return salted_sort(lines, *map(asc_nulls_last, LINE_SORT_COLUMNS))


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the retail export."""
    return profiling.head(
        STORE_LINES.read(spark, data_dir).select(*LINE_SORT_COLUMNS), LINE_SORT_COLUMNS
    )


def last_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of the retail export, to check for truncation."""
    return profiling.tail(
        STORE_LINES.read(spark, data_dir).select(*LINE_SORT_COLUMNS), LINE_SORT_COLUMNS
    )


def current_products(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write and return the product dimension, deduplicated by product ID."""
    products = dimensions.current_products(STORE_LINES.read(spark, data_dir))
    return Lake.at(spark, base).replace(dimensions.CURRENT_PRODUCTS_TABLE, products)


def order_lines(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    database: str = "tallymark_retail",
) -> DataFrame:
    """Publish the star schema to the catalog and return the registered ``orders`` table."""
    Star.split(STORE_LINES.read(spark, data_dir)).publish(
        Lake.at(spark, base), database
    )
    return spark.table(f"`{database}`.orders")


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall order count, sales and profit."""
    return reports.aggregate_totals(_load_star(spark, data_dir).orders)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, sales and profit by customer ID. Null IDs form one group."""
    return reports.aggregate_totals(_load_star(spark, data_dir).orders, "customer_id")


def totals_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs with above-average sales and their difference from the mean."""
    return reports.SalesReports(_load_star(spark, data_dir)).totals_above_average()


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value of each order."""
    return reports.compute_order_values(_load_star(spark, data_dir).orders)


def largest_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order value per customer."""
    return reports.compute_max_order_values(_load_star(spark, data_dir).orders)


def mean_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order value per customer, rounded to the cent."""
    mean_order_value = (
        money_mean("order_value").cast(MONEY_TYPE).alias("mean_order_value")
    )
    return order_values(spark, data_dir).groupBy("customer_id").agg(mean_order_value)


def orders_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each customer's orders by descending order value."""
    order_by = [desc_nulls_last("order_value"), asc_nulls_last("order_id")]
    return with_row_numbers(
        order_values(spark, data_dir), order_by, "place", groups=["customer_id"]
    )


def current_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard with one row per customer, using their current attributes."""
    return reports.SalesReports(_load_star(spark, data_dir)).customer_leaderboard()


def loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer tiers by dense rank of order count. Tier 1 has the most orders."""
    order_counts = (
        customer_totals(spark, data_dir).select("customer_id", "total_orders").dropna()
    )
    return (
        with_ranks(order_counts, "total_orders")
        .drop("rank")
        .withColumnRenamed("dense_rank", "tier")
    )


def top_customer_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customer by sales in each current region, including ties."""
    top_customers = top_per_group(
        _load_customer_totals(spark, data_dir), ["region"], "total_sales"
    )
    return top_customers.select("region", "customer_id", "customer_name", "total_sales")


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and sales by current customer segment."""
    return (
        _load_customer_totals(spark, data_dir)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by current customer segment, pivoted on current region."""
    sales = _load_customer_totals(spark, data_dir).withColumnRenamed(
        "total_sales", "sales"
    )
    return overview.pivot_sales_by_region(sales, ["segment"])


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by sales."""
    products = _load_product_totals(spark, data_dir)
    return products.orderBy(desc_nulls_last("total_sales"), "product_id").limit(count)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with negative total profit."""
    return _load_product_totals(spark, data_dir).filter(col("total_profit") < 0)


def product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales."""
    return with_ranks(_load_product_totals(spark, data_dir), "total_sales").drop(
        "dense_rank"
    )


def product_ranks_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales within their current category."""
    return with_ranks(
        _load_product_totals(spark, data_dir), "total_sales", ["category"]
    ).drop("dense_rank")


def ship_mode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipping mode's percentage of total sales."""
    orders = _load_star(spark, data_dir).orders
    sales_by_mode = orders.groupBy("ship_mode").agg(
        money_sum("sales").alias("total_sales")
    )
    grand_total = orders.agg(money_sum("sales")).scalar()
    return sales_by_mode.withColumn("share_pct", percentage("total_sales", grand_total))
