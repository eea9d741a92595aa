"""Composite data quality score from 0 to 100 across CRM, billing and analytics."""

import math
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tallymark.functions.arithmetic import exact_sum, weighted_mean
from tallymark.operators import drift
from tallymark.operators.drift import DEFAULT_THRESHOLDS, DriftLimits
from tallymark.operators.reports import combine_summaries
from tallymark.plans.quality.billing import COMPLETED
from tallymark.plans.quality.comparison import (
    summarize_comparison,
    count_rows_per_customer,
)
from tallymark.plans.quality.reconciliation import (
    TOLERANCE,
    compare_daily_metrics,
    summarize_reconciliation,
)
from tallymark.sources.scratch import materialize


@dataclass(frozen=True)
class TrustWeights:
    """Weights of the trust score components."""

    completeness: float = 0.30
    uniqueness: float = 0.20
    consistency: float = 0.35
    stability: float = 0.15

    def __post_init__(self) -> None:
        weights = astuple(self)
        if min(weights) < 0 or not math.isclose(sum(weights), 1):
            raise ValueError(
                f"trust weights must be non-negative and sum to 1: {weights}"
            )


DEFAULT_WEIGHTS = TrustWeights()


class BillingActivity:
    """Cleaned billing aggregated by date and customer, materialized for reuse across metrics."""

    def __init__(self, billing: DataFrame) -> None:
        self.rows = billing
        day = col("transaction_date")
        is_completed = col("status") == COMPLETED
        grouped = billing.groupBy(
            day.alias("date"), "customer_id", is_completed.alias("completed")
        )
        self.groups = materialize(grouped.agg(*drift.moment_aggregates("amount")))
        self._days = drift.merge_moments(self.groups)

    def daily_figures(self) -> DataFrame:
        """Compute daily metrics for reconciliation. A customer has one completed group per date."""
        return (
            self.groups.filter(col("completed") & col("date").isNotNull())
            .groupBy("date")
            .agg(
                count("customer_id").alias("billing_total_customers"),
                exact_sum("sum").alias("billing_total_revenue"),
                try_divide(exact_sum("sum"), F.sum("size")).alias(
                    "billing_avg_transaction"
                ),
            )
        )

    def volume_drift(self, thresholds: DriftLimits) -> DataFrame:
        daily_counts = self._days.groupBy("date").agg(
            F.sum("row_count").alias("row_count")
        )
        return drift.score_volume(daily_counts, thresholds)

    def distribution_drift(self, thresholds: DriftLimits) -> DataFrame:
        return drift.score_distribution(self._days, thresholds)


def compute_trust_score(
    crm: DataFrame,
    billing: BillingActivity,
    analytics: DataFrame,
    weights: TrustWeights = DEFAULT_WEIGHTS,
    tolerance: float = TOLERANCE,
    thresholds: DriftLimits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row with four component scores from 0 to 1 and their weighted ``trust_score``.

    Each component is one minus a defect rate: missing emails, cities and amounts (completeness);
    duplicate ids (uniqueness); orphan records and mismatched days (consistency); days and periods
    with drift (stability). A component that can't be measured is null, and its weight is
    redistributed across the others.
    """
    drift_rate = avg(col("drift_flag").cast("int"))
    stats = combine_summaries(
        summarize_comparison(
            count_rows_per_customer(crm, billing.groups, "row_count"), billing.rows
        ),
        summarize_reconciliation(
            compare_daily_metrics(billing.daily_figures(), analytics, tolerance)
        ),
        billing.volume_drift(thresholds)
        .dropna(subset="baseline_mean")
        .agg(drift_rate.alias("odd_days")),
        billing.distribution_drift(thresholds)
        .filter("compared")
        .agg(drift_rate.alias("odd_periods")),
    )
    crm_rows = stats.crm_row_count
    billing_rows = stats.billing_row_count
    missing_count = (
        stats.crm_missing_email + stats.crm_missing_city + stats.billing_missing_amount
    )
    duplicate_count = (
        stats.crm_duplicate_customer_ids + stats.billing_duplicate_transaction_ids
    )
    orphan_rate = try_divide(stats.billing_orphan_records, billing_rows)
    mismatch_rate = try_divide(stats.days_with_mismatch, stats.days_compared)
    components = stats.select(
        (1 - try_divide(missing_count, 2 * crm_rows + billing_rows)).alias(
            "completeness"
        ),
        (1 - try_divide(duplicate_count, crm_rows + billing_rows)).alias("uniqueness"),
        (1 - _mean(orphan_rate, mismatch_rate)).alias("consistency"),
        (1 - _mean(stats.odd_days, stats.odd_periods)).alias("stability"),
    )
    score = weighted_mean(
        *((col(name), weight) for name, weight in asdict(weights).items())
    )
    return components.withColumn("trust_score", 100 * score)


def _mean(*rates: Column) -> Column:
    return weighted_mean(*((rate, 1.0) for rate in rates))
