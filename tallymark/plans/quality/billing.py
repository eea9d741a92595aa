"""Business rules for cleaned billing rows: completion, late arrival and daily metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    lit,
    raise_error,
    trunc,
)

from tallymark.functions.arithmetic import exact_mean, exact_sum

COMPLETED = "completed"

# A record is due on the day after its transaction.
DELIVERY_SLA_DAYS = 1

# A transaction's current record is the one that sorts highest by these columns.
PRECEDENCE_COLUMNS = (
    "received_on",
    "amount",
    "transaction_date",
    "customer_id",
    "status",
)


def completed(billing: DataFrame) -> DataFrame:
    """Return the completed, dated rows used in daily metrics, including duplicates and orphans."""
    return billing.filter(
        (col("status") == COMPLETED) & col("transaction_date").isNotNull()
    )


def is_late() -> Column:
    """Return whether a row missed the delivery SLA, or null if either date is missing."""
    return datediff("received_on", "transaction_date") > DELIVERY_SLA_DAYS


def quarter_label() -> Column:
    """Return a chronologically sortable label for the calendar quarter of ``received_on``."""
    quarter = concat(lit("quarter-"), trunc("received_on", "quarter").cast("string"))
    return coalesce(
        quarter, raise_error("rows without received_on belong to no quarter")
    )


def daily_figures(billing: DataFrame) -> DataFrame:
    """Compute the completed row count, paying customers, revenue and mean amount per ``date``.

    Spark counts distinct customers by first grouping on both date and customer, so neither a
    hot date nor a hot customer skews the work onto a single task.
    """
    return (
        completed(billing)
        .groupBy(col("transaction_date").alias("date"))
        .agg(
            count("*").alias("billing_rows"),
            count_distinct("customer_id").alias("billing_total_customers"),
            exact_sum("amount").alias("billing_total_revenue"),
            exact_mean("amount").alias("billing_avg_transaction"),
        )
    )
