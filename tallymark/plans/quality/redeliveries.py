"""Billing delivery checks: corrections, duplicate charges and delivery lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, struct

from tallymark.functions.arithmetic import percentage
from tallymark.operators.duplicates import count_by_key
from tallymark.operators.ranking import with_running_total
from tallymark.plans.quality.billing import PRECEDENCE_COLUMNS, completed


def find_corrections(billing: DataFrame) -> DataFrame:
    """Return transactions whose amount or status differs between their first and current versions.

    Daily metrics include every record, so each correction to a completed row distorts them.
    """
    record = struct(*PRECEDENCE_COLUMNS)
    versions = (
        billing.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(F.min(record).alias("first"), F.max(record).alias("current"))
    )
    is_unchanged = expr(
        "first.amount <=> current.amount AND first.status <=> current.status"
    )
    return versions.filter(~is_unchanged).select(
        "transaction_id",
        *(
            col(f"{version}.{name}").alias(f"{version}_{name}")
            for name in ("received_on", "amount", "status")
            for version in ("first", "current")
        ),
    )


def double_charges(billing: DataFrame) -> DataFrame:
    """Find charges with the same customer, date and amount but different transaction ids.

    Id-based checks miss these because each transaction is valid on its own.
    """
    charges = completed(billing).filter(
        col("customer_id").isNotNull() & (col("amount") > 0)
    )
    return (
        charges.groupBy("customer_id", "transaction_date", "amount")
        .agg(
            count_distinct("transaction_id").alias("transactions"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
        .filter(col("transactions") > 1)
    )


def delivery_lag(billing: DataFrame) -> DataFrame:
    """Count dated rows by days from transaction to delivery, with the cumulative percentage.

    Use this to decide how long to wait for late-arriving data before reconciling a day's metrics.
    """
    lag = datediff("received_on", "transaction_date").alias("lag_days")
    lag_counts = with_running_total(
        count_by_key(billing, lag).dropna(),
        [col("lag_days")],
        col("row_count"),
        "rows_by_then",
    )
    total_rows = lag_counts.agg(F.max("rows_by_then")).scalar()
    return lag_counts.withColumn(
        "delivered_pct", percentage("rows_by_then", total_rows)
    )
