"""Drill-down queries for the rows and values behind the data quality metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallymark.functions.arithmetic import percentage
from tallymark.functions.parsing import (
    parse_date,
    parse_double,
    parse_int,
    without_placeholders,
)
from tallymark.operators.comparison import flag_unmatched, filter_matched
from tallymark.operators.duplicates import (
    count_by_key,
    find_duplicate_keys,
    sum_duplicates,
)
from tallymark.operators.reports import union_with_label
from tallymark.plans.quality import bronze, comparison, reconciliation, silver
from tallymark.plans.quality.billing import completed
from tallymark.plans.quality.queries import (
    clean_analytics,
    clean_billing,
    clean_crm,
    daily_billing_kpis,
)
from tallymark.plans.quality.systems import BILLING, CRM, SYSTEMS
from tallymark.sources.csv_files import write_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import BILLING_CUSTOMERS


def source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export, for reconciliation with the source system's own count."""
    counts = {
        system.name: count_by_key(system.export.read(spark, data_dir))
        for system in SYSTEMS
    }
    return union_with_label("dataset", counts)


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source file in each export, using lineage metadata."""
    exports = {
        s.name: bronze.with_lineage(s.export.read(spark, data_dir)) for s in SYSTEMS
    }
    source_file = col("_source_file").alias("source_file")
    return count_by_key(union_with_label("dataset", exports), "dataset", source_file)


def placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each placeholder value."""
    return _profile_rejected_by_rules(spark, data_dir, without_placeholders)


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string patterns that fail to parse as numbers."""
    return _profile_rejected_by_rules(spark, data_dir, parse_double, parse_int)


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string patterns that fail to parse as dates."""
    return _profile_rejected_by_rules(spark, data_dir, parse_date)


def _profile_rejected_by_rules(
    spark: SparkSession, data_dir: str, *rules: Callable
) -> DataFrame:
    reports = {}
    for system in SYSTEMS:
        if columns := [name for name, rule in system.rules.items() if rule in rules]:
            raw_df = system.export.read(spark, data_dir)
            reports[system.name] = silver.profile_rejected_values(
                system, raw_df, columns
            )
    return union_with_label("dataset", reports)


def completed_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed billing rows used in the daily metrics."""
    return completed(clean_billing(spark, data_dir))


def undated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing rows that have an amount but no transaction date."""
    is_undated = col("transaction_date").isNull() & col("amount").isNotNull()
    return clean_billing(spark, data_dir).filter(is_undated)


def billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM rows whose customer ID appears in billing."""
    return filter_matched(
        clean_crm(spark, data_dir), clean_billing(spark, data_dir), "customer_id"
    )


def billing_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CRM and billing customer lists on data quality and transaction coverage."""
    billing_customers = CRM.clean(BILLING_CUSTOMERS.read(spark, data_dir))
    customer_lists = {"crm": clean_crm(spark, data_dir), "billing": billing_customers}
    return comparison.compare_customer_lists(
        customer_lists, clean_billing(spark, data_dir)
    )


def orphan_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of orphan billing rows per status."""
    billing = clean_billing(spark, data_dir)
    crm = clean_crm(spark, data_dir)
    flagged = flag_unmatched(
        billing.select("status", "customer_id"), crm, "customer_id", "orphan"
    )
    return (
        flagged.groupBy("status")
        .agg(count("*").alias("row_count"), count_if("orphan").alias("orphan_rows"))
        .withColumn("orphan_pct", percentage("orphan_rows", "row_count"))
    )


def duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplicating by ID would remove from each system."""
    id_counts = {
        CRM.name: count_by_key(clean_crm(spark, data_dir), "customer_id"),
        BILLING.name: count_by_key(clean_billing(spark, data_dir), "transaction_id"),
    }
    duplicate_count = sum_duplicates().alias("surplus_rows")
    return union_with_label(
        "dataset",
        {name: counts.agg(duplicate_count) for name, counts in id_counts.items()},
    )


def repeated_crm_ids(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write and return the drill-down table of duplicate CRM IDs."""
    duplicate_ids = find_duplicate_keys(clean_crm(spark, data_dir), "customer_id")
    return Lake.at(spark, base).replace(
        comparison.DUPLICATE_CRM_IDS_TABLE, duplicate_ids
    )


def aligned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily analytics and billing metrics without applying tolerance checks."""
    billing_kpis = daily_billing_kpis(spark, data_dir)
    analytics = clean_analytics(spark, data_dir)
    return reconciliation.join_daily_metrics(billing_kpis, analytics)


def _load_daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    billing_kpis = daily_billing_kpis(spark, data_dir)
    analytics = clean_analytics(spark, data_dir)
    return reconciliation.compare_daily_metrics(billing_kpis, analytics)


def figure_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative difference between analytics and billing per day and metric."""
    return reconciliation.unpivot_metrics(_load_daily_comparison(spark, data_dir))


def figures_beyond_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each metric's relative difference exceeds the tolerance."""
    return (
        figure_differences(spark, data_dir)
        .groupBy("figure")
        .agg(
            count("difference").alias("days_compared"),
            count_if(col("difference") > reconciliation.TOLERANCE).alias("days_beyond"),
        )
    )


def one_sided_days(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write the gold reconciliation table and return the days with metrics in only one system."""
    lake = Lake.at(spark, base)
    reconciliation.reconcile(
        lake, clean_billing(spark, data_dir), clean_analytics(spark, data_dir)
    )
    return lake.read(reconciliation.DAILY_RECONCILIATION_TABLE).filter(
        reconciliation.is_unmatched()
    )


def mismatched_days(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Export the mismatched days as CSV for the system owners and return them."""
    flagged = _load_daily_comparison(spark, data_dir).filter("mismatch_flag")
    return write_csv(flagged, Lake.at(spark, base).path("mismatched_days"))
