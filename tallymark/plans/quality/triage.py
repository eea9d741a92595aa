"""Classify billing rows by data quality defect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    when,
    zeroifnull,
)

from tallymark.functions.columns import month_start
from tallymark.operators.comparison import flag_unmatched
from tallymark.operators.reports import union_by_name
from tallymark.operators.skew import flag_first_per_key
from tallymark.plans.quality.billing import PRECEDENCE_COLUMNS, is_late
from tallymark.sources.lake import Lake

TRIAGED_BILLING_TABLE = "gold/billing"


def with_verdicts(billing: DataFrame, crm: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each cleaned billing row: its first failed check, or ``trusted``."""
    order_by = [desc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    flagged = flag_unmatched(billing, crm, "customer_id", "is_orphan")
    flagged = flag_first_per_key(
        flagged, "transaction_id", order_by, "is_current", probe=billing
    )
    verdict = (
        when(col("transaction_id").isNull(), "no_id")
        .when(~col("is_current"), "superseded")
        .when(col("transaction_date").isNull(), "no_date")
        .when(col("amount").isNull(), "no_amount")
        .when(col("is_orphan"), "orphan")
        .otherwise("trusted")
    )
    return flagged.withColumn("verdict", verdict).drop("is_orphan", "is_current")


def quarantine(lake: Lake, billing: DataFrame, crm: DataFrame) -> DataFrame:
    """Overwrite the trusted and quarantine tables and return their union."""
    classified = with_verdicts(billing, crm)
    is_trusted = col("verdict") == "trusted"
    tables = lake.replace_pair(
        TRIAGED_BILLING_TABLE, classified, is_trusted, ("trusted", "quarantine")
    )
    return union_by_name(tables)


def count_monthly_defects(billing: DataFrame, crm: DataFrame) -> DataFrame:
    """Count incomplete, orphan, late and duplicate rows by month received.

    The duplicate count is the month's rows with an id minus the ids first received that month.
    Using two counts avoids the sort that a ``row_number`` window per id would require.
    """
    row_flags = billing.select(
        month_start("received_on").alias("month"),
        "customer_id",
        col("amount").isNull().alias("no_amount"),
        col("transaction_date").isNull().alias("undated"),
        is_late().alias("late"),
        col("transaction_id").isNotNull().alias("has_id"),
    )
    monthly_counts = (
        flag_unmatched(row_flags, crm, "customer_id", "orphan")
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            count_if("no_amount").alias("missing_amount_rows"),
            count_if("undated").alias("undated_rows"),
            count_if("orphan").alias("orphan_rows"),
            count_if("late").alias("late_rows"),
            count_if("has_id").alias("rows_with_id"),
        )
    )
    new_id_counts = (
        billing.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(month_start(F.min("received_on")).alias("month"))
        .groupBy("month")
        .agg(count("*").alias("new_ids"))
    )
    return (
        monthly_counts.join(new_id_counts, "month", "left")
        .withColumn("repeated_rows", col("rows_with_id") - zeroifnull("new_ids"))
        .drop("rows_with_id", "new_ids")
    )
