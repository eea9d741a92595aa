"""The whole retail analysis: load the export, split it and store every report."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallymark.functions.arithmetic import MONEY_TYPE, money_sum
from tallymark.operators.reports import union_by_name
from tallymark.plans.retail.dimensions import build_deduplicated_star
from tallymark.plans.retail.reports import SalesReports, aggregate_totals
from tallymark.plans.retail.staging import load_export
from tallymark.plans.retail.star import Star
from tallymark.session import run_in_parallel
from tallymark.sources.lake import Lake

REPORTS = (
    SalesReports.customer_leaderboard,
    SalesReports.customer_sales_rank,
    SalesReports.customer_region_rank,
    SalesReports.customer_order_ranking,
    SalesReports.customers_above_average,
    SalesReports.above_average_margin,
    SalesReports.sales_vs_average,
    SalesReports.top_product_per_category,
    SalesReports.customer_sales_summary,
    SalesReports.largest_order_per_customer,
    SalesReports.single_order_customers,
    SalesReports.top_customers,
    SalesReports.bottom_customers,
)

# A report's control total is the sum of whichever of these columns it has.
_CONTROL_COLUMNS = ("total_sales", "sales", "max_order_value")


def run_analysis(
    lake: Lake, path: str, unique_keys: bool = False, multiline: bool = True
) -> DataFrame:
    """Replace all retail tables and reports from a CSV export; return each report's control totals.

    With ``unique_keys`` the dimensions keep one row per id, so that no report repeats sales.
    """
    loaded = load_export(lake, path, multiline).loaded
    star = (
        build_deduplicated_star(loaded) if unique_keys else Star.split(loaded)
    ).store(lake)
    totals = lake.replace(
        "retail/customer_totals", aggregate_totals(star.orders, "customer_id")
    )
    reports = SalesReports(star, totals)

    def deliver(report: Callable[[SalesReports], DataFrame]) -> DataFrame:
        rows = lake.replace(f"retail/reports/{report.__name__}", report(reports))
        value = next(
            (c for c in _CONTROL_COLUMNS if c in rows.columns),
            lit(None).cast(MONEY_TYPE),
        )
        return rows.agg(
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
            money_sum(value).alias("value_sum"),
        )

    return union_by_name(run_in_parallel(lake.spark, deliver, REPORTS))
