"""Streaming reports that process all available data in an input directory and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.plans.customers.history import CustomerHistory
from tallymark.plans.quality.systems import ANALYTICS, BILLING
from tallymark.sources.lake import Lake
from tallymark.sources.tables import BILLING_TRANSACTIONS, CRM_CUSTOMERS, CRM_UPDATES
from tallymark.streaming import layers, watches


def _read_clean_billing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return BILLING.clean(BILLING_TRANSACTIONS.stream(spark, data_dir))


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream billing into silver and return data quality metrics per delivery date."""
    lake = Lake.scratch(spark)
    bronze_df = BILLING_TRANSACTIONS.stream(spark, data_dir)
    layers.stream_to_silver(lake, BILLING, bronze_df).awaitTermination()
    silver_df = lake.read(
        layers.silver_table(BILLING), schema=BILLING.clean(bronze_df).schema
    )
    return layers.summarize_daily_deliveries(silver_df)


def stream_deduplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the billing stream, no matter how late or how often records are redelivered."""
    lake = Lake.scratch(spark)
    bronze_df = BILLING_TRANSACTIONS.stream(spark, data_dir)
    layers.drop_redeliveries(lake, bronze_df).awaitTermination()
    return lake.read(layers.DISTINCT_BILLING_TABLE, schema=bronze_df.schema).select(
        *BILLING.expected
    )


def stream_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally reconcile daily metrics from the billing stream against analytics."""
    monitor = watches.ReconciliationMonitor(Lake.scratch(spark))
    analytics_df = ANALYTICS.read_clean(spark, data_dir)
    monitor.start(
        _read_clean_billing_stream(spark, data_dir), analytics_df
    ).awaitTermination()
    return monitor.current()


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume alerts still active once the billing stream has caught up."""
    monitor = watches.VolumeMonitor(Lake.scratch(spark))
    monitor.start(_read_clean_billing_stream(spark, data_dir)).awaitTermination()
    return monitor.current()


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of streamed billing rows for each customer missing from the CRM."""
    monitor = watches.OrphanMonitor(Lake.scratch(spark))
    crm_df = CRM_CUSTOMERS.read(spark, data_dir)
    monitor.start(
        _read_clean_billing_stream(spark, data_dir), crm_df
    ).awaitTermination()
    return monitor.current()


def stream_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC stream into the CRM table and return each row with its last change ID."""
    history = CustomerHistory(Lake.scratch(spark))
    history.start_from(CRM_CUSTOMERS.read(spark, data_dir))
    watches.start_cdc_stream(
        history, CRM_UPDATES.stream(spark, data_dir)
    ).awaitTermination()
    last_change_id = col("change_id").alias("last_change_id")
    return history.read().select(*CRM_CUSTOMERS.columns, last_change_id)
