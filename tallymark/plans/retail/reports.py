"""Customer and product reports over the star schema.

Order lines are aggregated by key before joining to a dimension, so high-volume customers or
products do not skew the join. Reports that count a key's sales once per dimension row multiply
the aggregated total instead of fanning out the order lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
)

from tallymark.functions.arithmetic import (
    MONEY_TYPE,
    money_mean,
    money_sum,
    money_multiply,
)
from tallymark.operators.duplicates import count_by_key
from tallymark.operators.ranking import top_per_group, with_ranks, with_row_numbers
from tallymark.operators.skew import salted_sort
from tallymark.plans.retail.star import Star
from tallymark.sources.scratch import materialize

_CUSTOMER_COLUMNS = ("customer_name", "segment", "region")
_TOTAL_COLUMNS = ("total_orders", "total_sales", "total_profit")
_SALES_RANKS = {"rank": "sales_rank", "dense_rank": "sales_dense_rank"}


def aggregate_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate order count, sales and profit by ``keys``. Null keys form their own group."""
    return orders.groupBy(*keys).agg(
        count_distinct("order_id").alias("total_orders"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


def compute_order_values(orders: DataFrame) -> DataFrame:
    """Sum sales per order. A customer's lines with a null order ID count as one order."""
    return orders.groupBy("customer_id", "order_id").agg(
        money_sum("sales").alias("order_value")
    )


def compute_max_order_values(orders: DataFrame) -> DataFrame:
    """Return the maximum order value per customer."""
    max_order_value = F.max("order_value").alias("max_order_value")
    return compute_order_values(orders).groupBy("customer_id").agg(max_order_value)


class SalesReports:
    """Sales reports, one per method. The grain is one row per customer dimension row unless noted.

    Most reports use per-customer totals; pass ``totals`` to reuse precomputed ones.
    """

    def __init__(self, star: Star, totals: DataFrame | None = None) -> None:
        self.star = star
        self.totals = (
            aggregate_totals(star.orders, "customer_id") if totals is None else totals
        )

    def customer_sales_summary(self) -> DataFrame:
        """Return order count, sales and profit per customer, sorted by descending sales."""
        summary = self._with_details(self.totals).select(
            *_CUSTOMER_COLUMNS, *_TOTAL_COLUMNS
        )
        return salted_sort(summary, desc_nulls_last("total_sales"))

    def top_customers(self, count: int = 10) -> DataFrame:
        """Return the top ``count`` customers by sales."""
        return self._first_by_sales(desc_nulls_last("total_sales"), count)

    def bottom_customers(self, count: int = 10) -> DataFrame:
        """Return the bottom ``count`` customers by sales."""
        return self._first_by_sales(asc_nulls_last("total_sales"), count)

    def largest_order_per_customer(self, count: int = 20) -> DataFrame:
        """Return the top ``count`` customers by maximum order value."""
        df = self._with_details(compute_max_order_values(self.star.orders))
        df = df.select("customer_name", "region", "max_order_value")
        return _first(df, desc_nulls_last("max_order_value"), count)

    def single_order_customers(self) -> DataFrame:
        """Return single-order customers sorted by region, deduplicated across addresses in a region."""
        single_order_counts = self.totals.filter(col("total_orders") == 1).select(
            "customer_id", col("total_orders").alias("order_count")
        )
        customers = self.star.customers.select(
            "customer_id", *_CUSTOMER_COLUMNS
        ).distinct()
        df = self.star.attach(customers, single_order_counts, "customer_id").drop(
            "customer_id"
        )
        return salted_sort(df, asc_nulls_last("region"))

    def customers_above_average(self) -> DataFrame:
        """Return customers whose total sales exceed the mean across all customers."""
        return self._with_details(self.totals_above_average()).select(
            "customer_id", *_CUSTOMER_COLUMNS
        )

    def above_average_margin(self) -> DataFrame:
        """Return above-average customers and their difference from the mean, by descending sales."""
        df = self._with_details(self.totals_above_average())
        return salted_sort(df.drop("customer_id"), desc("total_sales"))

    def totals_above_average(self) -> DataFrame:
        """Return one row per customer ID with above-average sales and its difference from the mean."""
        sales = materialize(self._sales())
        diff_from_mean = (
            col("total_sales") - sales.agg(money_mean("total_sales")).scalar()
        )
        return sales.filter(diff_from_mean > 0).withColumn(
            "above_avg_by", diff_from_mean.cast(MONEY_TYPE)
        )

    def customer_leaderboard(self) -> DataFrame:
        """Return customer totals and sales ranks. Ranking is per ID, so an ID's rows share a rank."""
        ranked = with_ranks(self.totals, "total_sales").withColumnsRenamed(_SALES_RANKS)
        columns = (
            "sales_rank",
            *_CUSTOMER_COLUMNS,
            *_TOTAL_COLUMNS,
            "sales_dense_rank",
        )
        return salted_sort(self._with_details(ranked).select(*columns), "sales_rank")

    def customer_sales_rank(self) -> DataFrame:
        """Rank each (ID, name, segment) group by sales, counting sales once per address."""
        ranked = with_ranks(self._sales_per_name_and("segment"), "total_sales")
        return salted_sort(ranked.withColumnsRenamed(_SALES_RANKS), "sales_rank")

    def customer_region_rank(self) -> DataFrame:
        """Rank (ID, name) groups per region, counting sales once per dimension row in that region."""
        ranked = with_ranks(
            self._sales_per_name_and("region"), "total_sales", groups=["region"]
        )
        df = ranked.drop("dense_rank").withColumnRenamed("rank", "region_rank")
        return salted_sort(df, asc_nulls_last("region"), "region_rank")

    def top_product_per_category(self) -> DataFrame:
        """Return each category's top products by sales, counting sales once per dimension row."""
        products = self.star.products.select("category", "product_id")
        sales = self._multiplied(
            products, aggregate_totals(self.star.orders, "product_id"), "product_id"
        )
        return top_per_group(sales, ["category"], "total_sales")

    def sales_vs_average(self) -> DataFrame:
        """Compare each order line's sales to the overall mean, sorted by descending difference."""
        mean_sales = self.star.orders.agg(money_mean("sales")).scalar()
        lines = self.star.orders.select(
            "order_id",
            "customer_id",
            "sales",
            mean_sales.cast(MONEY_TYPE).alias("avg_order_sales"),
            (col("sales") - mean_sales).cast(MONEY_TYPE).alias("diff_from_avg"),
        )
        return salted_sort(lines, desc_nulls_last("sales"))

    def customer_order_ranking(self) -> DataFrame:
        """Assign row numbers to each customer's order lines by descending sales."""
        lines = self.star.orders.select(
            "customer_id", "order_id", "order_date", "sales"
        )
        order_by = [
            desc_nulls_last("sales"),
            *map(asc_nulls_last, ("order_id", "order_date")),
        ]
        return with_row_numbers(
            lines, order_by, "order_rank", ["customer_id"], self.star.export
        )

    def _sales(self) -> DataFrame:
        return self.totals.select("customer_id", "total_sales")

    def _with_details(self, metrics: DataFrame) -> DataFrame:
        customers = self.star.customers.select("customer_id", *_CUSTOMER_COLUMNS)
        return self.star.attach(customers, metrics, "customer_id")

    def _first_by_sales(self, order_by: Column, count: int) -> DataFrame:
        df = self._with_details(self._sales()).select(*_CUSTOMER_COLUMNS, "total_sales")
        return _first(df, order_by, count)

    def _sales_per_name_and(self, attribute: str) -> DataFrame:
        customers = self.star.customers.select(
            "customer_id", "customer_name", attribute
        )
        return self._multiplied(customers, self.totals, "customer_id").drop(
            "customer_id"
        )

    def _multiplied(
        self, dimension: DataFrame, totals: DataFrame, join_key: str
    ) -> DataFrame:
        """Join sales to each distinct ``dimension`` row, multiplied by that row's occurrence count."""
        row_counts = count_by_key(dimension, *dimension.columns)
        joined = self.star.attach(
            row_counts, totals.select(join_key, "total_sales"), join_key
        )
        weighted_sales = money_multiply("total_sales", "row_count").alias("total_sales")
        return joined.select(*dimension.columns, weighted_sales)


def _first(df: DataFrame, order_by: Column, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, breaking ties on all columns for determinism."""
    return df.orderBy(order_by, *map(asc_nulls_last, df.columns)).limit(count)
