"""Gold layer: reconcile daily metrics reported by analytics with those computed from billing."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    split_part,
    when,
)

from tallymark.functions.arithmetic import (
    exceeds_tolerance,
    exact_sum,
    null_to_false,
    percentage,
    relative_difference,
)
from tallymark.functions.columns import explode_records
from tallymark.operators.comparison import flag_unmatched
from tallymark.operators.duplicates import count_by_key
from tallymark.operators.reports import union_with_label
from tallymark.plans.quality.billing import completed, daily_figures, is_late
from tallymark.plans.quality.bronze import LINEAGE_TYPES, has_lineage
from tallymark.sources.lake import Lake

DAILY_RECONCILIATION_TABLE = "gold/daily_reconciliation"

# Maximum allowed difference between reported and billed values, as a fraction of the billed value.
TOLERANCE = 0.02


class Metric(NamedTuple):
    """Column names for a metric's reported value, billed value and relative difference."""

    reported: str
    billed: str
    difference: str


CUSTOMERS_METRIC = Metric(
    "total_customers", "billing_total_customers", "customers_diff_pct"
)
REVENUE_METRIC = Metric("total_revenue", "billing_total_revenue", "revenue_diff_pct")
AVG_TRANSACTION_METRIC = Metric(
    "avg_transaction", "billing_avg_transaction", "avg_txn_diff_pct"
)
METRICS = (CUSTOMERS_METRIC, REVENUE_METRIC, AVG_TRANSACTION_METRIC)

_REPORTED_COLUMNS = [metric.reported for metric in METRICS]
_BILLED_COLUMNS = [metric.billed for metric in METRICS]


def reconcile(
    lake: Lake, billing: DataFrame, analytics: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Overwrite the gold daily reconciliation table from cleaned rows and return it."""
    daily_df = compare_daily_metrics(daily_figures(billing), analytics, tolerance)
    return lake.replace(DAILY_RECONCILIATION_TABLE, daily_df)


def join_daily_metrics(billed: DataFrame, analytics: DataFrame) -> DataFrame:
    """Full outer join the analytics rows to the billed metrics on date.

    Analytics lineage columns are preserved when present.
    """
    lineage_cols = (name for name in LINEAGE_TYPES if name in analytics.columns)
    reported = analytics.select("date", *_REPORTED_COLUMNS, *lineage_cols)
    return reported.join(billed.select("date", *_BILLED_COLUMNS), "date", "full")


def is_unmatched() -> Column:
    """Return whether the customer count is null on either side of the daily join."""
    return (
        col(CUSTOMERS_METRIC.reported).isNull() | col(CUSTOMERS_METRIC.billed).isNull()
    )


def compare_daily_metrics(
    billed: DataFrame, analytics: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Join daily metrics and add their differences, as fractions of billing, and ``mismatch_flag``.

    A day is flagged if a difference exceeds the tolerance or either customer count is null.
    Null revenue alone is not flagged; :func:`reconcile_strict` handles that case.
    """
    differences = {
        m.difference: relative_difference(m.reported, m.billed) for m in METRICS
    }
    return (
        join_daily_metrics(billed, analytics)
        .withColumns(differences)
        .withColumn(
            "mismatch_flag",
            is_unmatched() | null_to_false(greatest(*differences) > tolerance),
        )
    )


def unpivot_metrics(daily_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`compare_daily_metrics` to one row per day and metric."""
    metric_records = explode_records(
        {
            "figure": metric.reported,
            "reported": col(metric.reported).cast("double"),
            "billed": col(metric.billed).cast("double"),
            "difference": col(metric.difference),
        }
        for metric in METRICS
    )
    return daily_df.select("date", metric_records)


def summarize_reconciliation(daily_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compare_daily_metrics` into a single summary row."""
    day_count = count("*")
    mismatch_count = count_if("mismatch_flag")
    return daily_df.agg(
        day_count.alias("days_compared"),
        (day_count - count(CUSTOMERS_METRIC.reported)).alias(
            "days_missing_in_analytics"
        ),
        (day_count - count(CUSTOMERS_METRIC.billed)).alias("days_missing_in_billing"),
        mismatch_count.alias("days_with_mismatch"),
        percentage(mismatch_count, day_count).alias("mismatch_rate_pct"),
        F.round(avg(100 * col(REVENUE_METRIC.difference)), 2).alias(
            "avg_revenue_diff_pct"
        ),
    )


def trace_flagged_days(daily_df: DataFrame, billing: DataFrame) -> DataFrame:
    """Trace each flagged ``date`` to its deliveries using the lineage in gold and silver billing.

    A ``delivery`` is the parent directory of a row's source file.
    """
    flagged = daily_df.filter("mismatch_flag")
    # Distinct dates have low cardinality, so broadcast them to avoid shuffling billing.
    dates = broadcast(flagged.select("date").distinct())
    billed = completed(billing).withColumnRenamed("transaction_date", "date")
    reported = flagged.dropna(subset="_source_file").withColumnRenamed(
        REVENUE_METRIC.reported, "amount"
    )
    datasets = {
        "analytics": reported,
        "billing": billed.join(dates, "date", "left_semi"),
    }
    lineage_dfs = {
        name: df.select("date", "amount", *LINEAGE_TYPES)
        for name, df in datasets.items()
    }
    delivery = split_part("_source_file", lit("/"), lit(-2)).alias("delivery")
    return (
        union_with_label("dataset", lineage_dfs)
        .groupBy("date", "dataset", delivery)
        .agg(
            count("*").alias("row_count"),
            exact_sum("amount").alias("revenue"),
            bool_and(has_lineage()).alias("has_lineage"),
        )
    )


def reconcile_strict(
    billed: DataFrame, analytics: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return a verdict per date, also catching null metrics, zero billing and report conflicts."""
    reports = (
        count_by_key(analytics.dropna(subset="date"), "date", *_REPORTED_COLUMNS)
        .groupBy("date")
        .agg(
            count("*").alias("reports"),
            *(F.max(name).alias(name) for name in _REPORTED_COLUMNS),
        )
    )
    is_incomplete = reduce(
        or_, (col(name).isNull() for name in _REPORTED_COLUMNS + _BILLED_COLUMNS)
    )
    is_mismatch = reduce(
        or_, (exceeds_tolerance(m.reported, m.billed, tolerance) for m in METRICS)
    )
    verdict = (
        when(col("reports") == 0, "missing_in_analytics")
        .when(col("billing_rows") == 0, "missing_in_billing")
        .when(col("reports") > 1, "conflicting_reports")
        .when(is_incomplete, "incomplete")
        .when(is_mismatch, "mismatch")
        .otherwise("ok")
    )
    return (
        billed.join(reports, "date", "full")
        .fillna(0, ["billing_rows", "reports"])
        .select("date", "billing_rows", "reports", verdict.alias("verdict"))
    )


def attribute_mismatches(
    billing: DataFrame,
    crm: DataFrame,
    analytics: DataFrame,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Report revenue from duplicate, orphan and late rows on days with a revenue mismatch.

    These are the rows that another system is most likely to treat differently. The three
    categories may overlap.
    """
    completed_df = completed(billing).select(
        col("transaction_date").alias("date"),
        "transaction_id",
        "customer_id",
        "amount",
        is_late().alias("late"),
    )
    payments = (
        flag_unmatched(completed_df, crm, "customer_id", "orphan")
        .groupBy("date", "transaction_id", "amount")
        .agg(
            count("*").alias("billed"),
            greatest(count("transaction_id") - 1, lit(0)).alias("repeated"),
            count_if("orphan").alias("orphan"),
            count_if("late").alias("late"),
        )
    )
    categories = ("billed", "repeated", "orphan", "late")
    billed = payments.groupBy("date").agg(
        *(
            exact_sum("amount", col(name)).alias(f"{name}_revenue")
            for name in categories
        )
    )
    reported = analytics.groupBy("date").agg(
        F.max(REVENUE_METRIC.reported).alias("reported_revenue")
    )
    mismatches = reported.join(billed, "date").filter(
        exceeds_tolerance("reported_revenue", "billed_revenue", tolerance)
    )
    return mismatches.withColumns(
        {c: F.round(c, 2) for c in mismatches.columns if c != "date"}
    )
