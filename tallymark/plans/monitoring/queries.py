"""Monitoring reports over a directory containing the billing export."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators import drift, sketches
from tallymark.operators.outliers import monthly_normal_range
from tallymark.operators.series import count_rows_per_day
from tallymark.plans.quality.billing import completed
from tallymark.plans.quality.systems import BILLING
from tallymark.sources.scratch import materialize

# A customer counts as active for this many days after a payment.
ACTIVE_DAYS = 30

# Fraction of billing rows at which a customer counts as a heavy hitter.
DOMINANT_SHARE = 0.005


def _load_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        count_rows_per_day(BILLING.read_clean(spark, data_dir), "transaction_date")
    )


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily billing row counts with the previous 30 days to detect outages and spikes."""
    return drift.score_volume(_load_daily_volume(spark, data_dir))


def daily_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily billing row counts with a model of trend and day-of-week seasonality."""
    return drift.fit_weekly_trend(_load_daily_volume(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in amount mean and standard deviation between consecutive 90-day periods."""
    moments = drift.daily_moments(
        BILLING.read_clean(spark, data_dir), "transaction_date", "amount"
    )
    return drift.score_distribution(moments).drop("compared")


def approx_quantile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per 90-day period, as a drift measure robust to outliers."""
    return drift.track_quantiles(
        BILLING.read_clean(spark, data_dir), "transaction_date", "amount"
    )


def amount_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outlier bounds for completed amounts, as a baseline robust to anomalies."""
    payments = completed(BILLING.read_clean(spark, data_dir))
    return monthly_normal_range(payments, "transaction_date", "amount")


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and approximate quartiles of amounts per status."""
    return sketches.approx_summary(
        BILLING.read_clean(spark, data_dir), "status", "amount"
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per day and over a trailing 30-day window."""
    payments = completed(BILLING.read_clean(spark, data_dir)).dropna(
        subset="customer_id"
    )
    active = sketches.rolling_approx_distinct(
        payments, "transaction_date", "customer_id", ACTIVE_DAYS
    )
    return active.withColumnsRenamed(
        {"daily": "daily_customers", "trailing": "trailing_customers"}
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter customer IDs in billing."""
    billing = BILLING.export.read(spark, data_dir)
    return sketches.heavy_hitters(billing, "customer_id", DOMINANT_SHARE)
