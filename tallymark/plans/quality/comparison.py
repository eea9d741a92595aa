"""Compare CRM and billing: duplicates, orphan transactions, inactive customers, missing fields."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallymark.functions.arithmetic import percentage, total
from tallymark.operators.duplicates import count_by_key, sum_duplicates
from tallymark.operators.reports import (
    union_with_label,
    combine_summaries,
    union_by_name,
)
from tallymark.operators.skew import skew_join
from tallymark.session import can_broadcast
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize

ORPHANS_TABLE = "silver/orphan_billing"
DUPLICATE_CRM_IDS_TABLE = "silver/repeated_crm_ids"


def compare(lake: Lake, crm: DataFrame, billing: DataFrame) -> DataFrame:
    """Overwrite the drill-down tables and return the result of :func:`summarize_comparison`.

    Row counts per ID are materialized once and reused to find orphans, duplicates and hot keys.
    """
    id_counts = materialize(count_rows_per_customer(crm, billing))
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("customer_id").alias("_id")
    orphan_ids = id_counts.filter(
        _is_unmatched() & id_counts.billing_rows.isNotNull()
    ).select(join_key)
    orphans = skew_join(
        billing.select("*", join_key),
        orphan_ids if can_broadcast(orphan_ids) else materialize(orphan_ids),
        "_id",
        "left_semi",
        probe=id_counts.select(join_key, "billing_rows"),
        weight="billing_rows",
    )
    duplicate_ids = id_counts.filter(id_counts.crm_rows > 1).select(
        "customer_id", id_counts.crm_rows.alias("row_count")
    )
    lake.replace_all(
        {ORPHANS_TABLE: orphans.drop("_id"), DUPLICATE_CRM_IDS_TABLE: duplicate_ids}
    )
    return summarize_comparison(id_counts, billing)


def summarize_comparison(id_counts: DataFrame, billing: DataFrame) -> DataFrame:
    """Compute ten CRM and billing consistency metrics from :func:`count_rows_per_customer` output.

    Duplicates are the rows beyond the first per ID. A null customer ID never matches, so it
    counts as an orphan in billing and as a customer with no transactions in the CRM.
    """
    return combine_summaries(
        _compute_customer_metrics(id_counts), _compute_transaction_metrics(billing)
    ).select(
        "crm_row_count",
        "billing_row_count",
        "crm_duplicate_customer_ids",
        "billing_duplicate_transaction_ids",
        "billing_orphan_records",
        percentage("billing_orphan_records", "billing_row_count").alias(
            "billing_orphan_pct"
        ),
        "crm_customers_with_no_transactions",
        "crm_missing_email",
        "crm_missing_city",
        "billing_missing_amount",
    )


def count_rows_per_customer(
    crm: DataFrame, billing: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count cleaned rows per ID in both systems, replacing two anti joins with one aggregation.

    This needs a single shuffle, with map-side combining. If billing is pre-aggregated, ``weight``
    names its row count column.
    """
    billing_count = (col(weight) if weight else lit(1)).alias("billed")
    sources = [
        crm.select("customer_id", "email", "city", lit(1).alias("listed")),
        billing.select("customer_id", billing_count),
    ]
    return (
        union_by_name(sources)
        .groupBy("customer_id")
        .agg(
            F.sum("listed").alias("crm_rows"),
            F.sum("billed").alias("billing_rows"),
            count("email").alias("emails"),
            count("city").alias("cities"),
        )
    )


def _is_unmatched() -> Column:
    return isnull("customer_id") | isnull("crm_rows") | isnull("billing_rows")


def _compute_customer_metrics(id_counts: DataFrame) -> DataFrame:
    """Compute the :func:`summarize_comparison` metrics that depend on the customer list."""
    is_unmatched = _is_unmatched()
    return id_counts.agg(
        total("crm_rows").alias("crm_row_count"),
        sum_duplicates("crm_rows").alias("crm_duplicate_customer_ids"),
        total(when(is_unmatched, id_counts.billing_rows)).alias(
            "billing_orphan_records"
        ),
        total(when(is_unmatched, id_counts.crm_rows)).alias(
            "crm_customers_with_no_transactions"
        ),
        total(id_counts.crm_rows - id_counts.emails).alias("crm_missing_email"),
        total(id_counts.crm_rows - id_counts.cities).alias("crm_missing_city"),
    )


def compare_customer_lists(
    customer_lists: Mapping[str, DataFrame], billing: DataFrame
) -> DataFrame:
    """Return one row of data quality and billing coverage metrics per ``customer_list``."""
    billing_counts = materialize(count_by_key(billing, "customer_id"))
    metrics = {
        name: _compute_customer_metrics(
            count_rows_per_customer(customers, billing_counts, "row_count")
        )
        for name, customers in customer_lists.items()
    }
    report = union_with_label("customer_list", metrics)
    report = report.toDF(
        *(re.sub("^(crm|billing)_", "", name) for name in report.columns)
    )
    total_billing_rows = billing_counts.agg(F.sum("row_count")).scalar()
    return report.withColumn(
        "orphan_pct", percentage("orphan_records", total_billing_rows)
    )


def _compute_transaction_metrics(billing: DataFrame) -> DataFrame:
    id_counts = billing.groupBy("transaction_id").agg(
        count("*").alias("rows"), count("amount").alias("amounts")
    )
    return id_counts.agg(
        total("rows").alias("billing_row_count"),
        sum_duplicates("rows").alias("billing_duplicate_transaction_ids"),
        total(id_counts.rows - id_counts.amounts).alias("billing_missing_amount"),
    )


def find_missing_customers(
    crm: DataFrame, billing_customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the IDs missing from either customer list, with their affected transaction counts."""
    source_ids = union_with_label(
        "found_in",
        {
            "crm": crm.select("customer_id"),
            "billing": billing_customers.select("customer_id"),
            "transaction": transactions.select("customer_id", "received_on"),
        },
    )
    return (
        source_ids.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            bool_or(source_ids.found_in == "crm").alias("in_crm"),
            bool_or(source_ids.found_in == "billing").alias("in_billing_customers"),
            count_if(source_ids.found_in == "transaction").alias("transaction_rows"),
            F.max("received_on").alias("last_received_on"),
        )
        .filter(~(col("in_crm") & col("in_billing_customers")))
    )
