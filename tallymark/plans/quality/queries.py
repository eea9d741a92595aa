"""Data quality reports over a directory of CRM, billing and analytics exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from tallymark.operators.comparison import filter_unmatched
from tallymark.operators.duplicates import count_duplicate_key_variants
from tallymark.operators.reports import union_with_label, union_by_name
from tallymark.plans.quality import (
    bronze,
    comparison,
    reconciliation,
    redeliveries,
    silver,
    triage,
)
from tallymark.plans.quality.billing import daily_figures
from tallymark.plans.quality.incremental import IncrementalDailyMetrics
from tallymark.plans.quality.publishing import BillingPublisher
from tallymark.plans.quality.systems import ANALYTICS, BILLING, CRM, SYSTEMS
from tallymark.plans.quality.trust import BillingActivity, compute_trust_score
from tallymark.sources.lake import Lake
from tallymark.sources.tables import (
    BILLING_CUSTOMERS,
    BILLING_TRANSACTIONS,
    CRM_CUSTOMERS,
)


def clean_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM rows with sign-up dates parsed and placeholder emails and cities set to null."""
    return CRM.read_clean(spark, data_dir)


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing rows with amounts and dates parsed."""
    return BILLING.read_clean(spark, data_dir)


def clean_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported daily metrics with dates and numbers parsed."""
    return ANALYTICS.read_clean(spark, data_dir)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Ingest the Parquet exports into bronze, clean them into silver and report schema drift."""
    lake = Lake.at(spark, base)
    exports = {
        f"bronze/{s.name}": s.export.read_as_stored(spark, data_dir) for s in SYSTEMS
    }
    lake.replace_all({table: bronze.with_lineage(df) for table, df in exports.items()})
    return silver.standardize(lake)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each expected column before and after cleaning."""
    return union_by_name(
        silver.completeness(s, s.export.read(spark, data_dir)) for s in SYSTEMS
    )


def crm_billing_comparison(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write orphan records and duplicate CRM ids, and summarize the CRM-billing comparison."""
    crm = clean_crm(spark, data_dir)
    billing = clean_billing(spark, data_dir)
    return comparison.compare(Lake.at(spark, base), crm, billing)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing rows with no matching CRM customer."""
    return filter_unmatched(
        clean_billing(spark, data_dir), clean_crm(spark, data_dir), "customer_id"
    )


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer id of each CRM row with no billing transactions."""
    ids = CRM_CUSTOMERS.read(spark, data_dir).select("customer_id")
    return filter_unmatched(
        ids, BILLING_TRANSACTIONS.read(spark, data_dir), "customer_id"
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers missing from the CRM or from the billing customer table."""
    tables = (CRM_CUSTOMERS, BILLING_CUSTOMERS, BILLING_TRANSACTIONS)
    return comparison.find_missing_customers(
        *(table.read(spark, data_dir) for table in tables)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and transaction ids, distinguishing exact copies from conflicts."""
    crm = CRM_CUSTOMERS.read(spark, data_dir)
    billing = BILLING_TRANSACTIONS.read(spark, data_dir).select(*BILLING.expected)
    return union_with_label(
        "dataset",
        {
            CRM.name: count_duplicate_key_variants(crm, "customer_id"),
            BILLING.name: count_duplicate_key_variants(billing, "transaction_id"),
        },
    )


def daily_billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily billing row count, paying customers, revenue and average amount."""
    return daily_figures(clean_billing(spark, data_dir))


def daily_reconciliation(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write and return the daily comparison of reported and billed metrics."""
    analytics = ANALYTICS.clean(
        bronze.with_lineage(ANALYTICS.export.read(spark, data_dir))
    )
    daily_df = reconciliation.reconcile(
        Lake.at(spark, base), clean_billing(spark, data_dir), analytics
    )
    return daily_df.drop(*bronze.LINEAGE_TYPES)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the compared, missing and mismatched days."""
    billed = daily_billing_kpis(spark, data_dir)
    analytics = clean_analytics(spark, data_dir)
    return reconciliation.summarize_reconciliation(
        reconciliation.compare_daily_metrics(billed, analytics)
    )


def reconciliation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per day, covering cases that the mismatch flag misses."""
    billed = daily_billing_kpis(spark, data_dir)
    analytics = clean_analytics(spark, data_dir)
    return reconciliation.reconcile_strict(billed, analytics)


def mismatch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue from duplicate, orphan and late rows on days with a revenue mismatch."""
    return reconciliation.attribute_mismatches(
        clean_billing(spark, data_dir),
        clean_crm(spark, data_dir),
        clean_analytics(spark, data_dir),
    )


def incremental_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge billing incrementally by quarter and return the stored daily metrics."""
    daily_metrics = IncrementalDailyMetrics(Lake.scratch(spark))
    daily_metrics.apply_by_quarter(clean_billing(spark, data_dir))
    return daily_metrics.figures()


def guarded_table_refresh(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Publish each quarter of billing that passes validation, in order, and return all attempts."""
    publisher = BillingPublisher(Lake.at(spark, base))
    publisher.refresh_by_quarter(clean_billing(spark, data_dir))
    quarter = substring("export", -10, 10).cast("date").alias("quarter")
    return publisher.attempts().select(quarter, "*").drop("export")


def trusted_billing(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write trusted and quarantined billing rows separately, and return all with their verdicts."""
    billing = clean_billing(spark, data_dir)
    crm = clean_crm(spark, data_dir)
    return triage.quarantine(Lake.at(spark, base), billing, crm)


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billing defects by month received."""
    return triage.count_monthly_defects(
        clean_billing(spark, data_dir), clean_crm(spark, data_dir)
    )


def billing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that were redelivered with a different amount or status."""
    return redeliveries.find_corrections(clean_billing(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate charges recorded under different transaction ids."""
    return redeliveries.double_charges(clean_billing(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of billing delivery lag in days."""
    return redeliveries.delivery_lag(clean_billing(spark, data_dir))


def trust_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trust score and its four components."""
    crm, billing, analytics = (system.read_clean(spark, data_dir) for system in SYSTEMS)
    return compute_trust_score(crm, BillingActivity(billing), analytics)
