"""Customer reports over a directory containing the CRM export, CDC feed and billing customers."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.comparison import field_differences, row_differences
from tallymark.plans.customers import identity
from tallymark.plans.customers.history import CustomerHistory, build_scd2_history
from tallymark.plans.customers.master import write_master
from tallymark.plans.customers.matching import find_fuzzy_duplicates
from tallymark.plans.quality.systems import CRM
from tallymark.sources.lake import Lake
from tallymark.sources.tables import BILLING_CUSTOMERS, CRM_CUSTOMERS, CRM_UPDATES


def _create_history(spark: SparkSession, data_dir: str) -> CustomerHistory:
    history = CustomerHistory(Lake.scratch(spark))
    history.start_from(CRM_CUSTOMERS.read(spark, data_dir))
    return history


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full CDC feed into the CRM table and return each row with its merge action."""
    history = _create_history(spark, data_dir)
    history.merge(CRM_UPDATES.read(spark, data_dir), "feed")
    return history.snapshot().select(*CRM_CUSTOMERS.columns, "action")


def dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one version of the CRM table per change batch and list the versions."""
    history = _create_history(spark, data_dir)
    history.merge_batches(CRM_UPDATES.read(spark, data_dir))
    return history.describe()


def version_diff(
    spark: SparkSession, data_dir: str, before: int = 2, after: int = 4
) -> DataFrame:
    """Return the rows added or removed between the table versions as of two batches."""
    history = _create_history(spark, data_dir)
    history.merge_batches(CRM_UPDATES.read(spark, data_dir))
    return row_differences(history.as_of(before), history.as_of(after))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's attributes, with validity intervals."""
    return build_scd2_history(CRM_UPDATES.read(spark, data_dir))


def value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between each customer's CRM and billing records."""
    crm = CRM.read_clean(spark, data_dir)
    billing = CRM.clean(BILLING_CUSTOMERS.read(spark, data_dir))
    differences = field_differences(
        crm, billing, "customer_id", identity.ATTRIBUTE_COLUMNS
    )
    return differences.toDF("customer_id", "field_name", "crm_value", "billing_value")


def crm_resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CRM records, keeping the most complete record for each ID."""
    return identity.select_most_complete_records(CRM.read_clean(spark, data_dir))


def customer_master_run(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write one master record per customer from the CRM, its CDC feed and billing customers."""
    tables = (CRM_CUSTOMERS, CRM_UPDATES, BILLING_CUSTOMERS)
    return write_master(
        Lake.at(spark, base), *(table.read(spark, data_dir) for table in tables)
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM IDs that are linked by shared email addresses."""
    return identity.cluster_by_email(CRM_CUSTOMERS.read(spark, data_dir))


def fuzzy_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match CRM and billing records that describe the same person under different IDs."""
    billing = CRM.clean(BILLING_CUSTOMERS.read(spark, data_dir))
    return find_fuzzy_duplicates(
        {"crm": CRM.read_clean(spark, data_dir), "billing": billing}
    )
