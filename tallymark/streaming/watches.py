"""Data quality monitors for the billing stream, and CDC upserts for the CRM.

Each monitor writes a new version of its table per micro-batch. Readers therefore always see a
complete result, and a micro-batch that Spark replays after a restart is detected by its label.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallymark.functions.arithmetic import exact_sum
from tallymark.operators.drift import DEFAULT_THRESHOLDS, DriftLimits, volume_alerts
from tallymark.operators.series import count_rows_per_day
from tallymark.operators.skew import skew_join
from tallymark.plans.customers.history import CustomerHistory
from tallymark.plans.quality.billing import completed
from tallymark.plans.quality.incremental import IncrementalDailyMetrics
from tallymark.plans.quality.reconciliation import TOLERANCE, compare_daily_metrics
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize, release
from tallymark.sources.tables import to_ddl
from tallymark.sources.versions import VersionedTable
from tallymark.streaming.runner import batch_label, start_stream

RECONCILIATION_TABLE = "live/gold/daily_reconciliation"
DAILY_BILLING_TABLE = "live/gold/daily_billing"
DAILY_VOLUME_TABLE = "live/gold/daily_volume"
ALERTS_TABLE = "live/gold/volume_alerts"
ORPHAN_ROWS_TABLE = "live/silver/orphan_billing"
ORPHAN_TOTALS_TABLE = "live/gold/orphan_tallies"

_ORPHAN_TOTALS_TYPES = {
    "customer_id": "bigint",
    "orphan_rows": "bigint",
    "total_amount": "double",
    "first_received_on": "date",
    "last_received_on": "date",
}


@dataclass(frozen=True)
class ReconciliationMonitor:
    """Reconcile daily billing against analytics. Late rows update their transaction date's row."""

    lake: Lake
    tolerance: float = TOLERANCE

    def start(
        self, billing_df: DataFrame, analytics_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start reconciling a cleaned billing stream against a cleaned analytics table."""
        daily_metrics = IncrementalDailyMetrics(self.lake, DAILY_BILLING_TABLE)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id)
            daily_metrics.apply({label: batch_df})
            self._table.add(
                compare_daily_metrics(
                    daily_metrics.figures(), analytics_df, self.tolerance
                ),
                label,
            )

        writer = completed(billing_df).writeStream.foreachBatch(process_batch)
        return start_stream(writer, self.lake, RECONCILIATION_TABLE, every)

    def current(self) -> DataFrame:
        """Return the reconciliation as of the last committed micro-batch."""
        return self._table.read()

    @property
    def _table(self) -> VersionedTable:
        return self.lake.versioned(RECONCILIATION_TABLE)


@dataclass(frozen=True)
class VolumeMonitor:
    """Alert on daily volume anomalies. An alert clears when late rows make up the shortfall."""

    lake: Lake
    limits: DriftLimits = DEFAULT_THRESHOLDS

    def start(self, billing_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start monitoring a cleaned billing stream, keeping one row count per date as state."""

        def process_batch(daily_counts_df: DataFrame, batch_id: int) -> None:
            stored_df = self.lake.replace(DAILY_VOLUME_TABLE, daily_counts_df)
            self._table.add(
                volume_alerts(stored_df, self.limits), batch_label(batch_id)
            )

        writer = count_rows_per_day(
            billing_df, "transaction_date"
        ).writeStream.outputMode("complete")
        return start_stream(
            writer.foreachBatch(process_batch), self.lake, ALERTS_TABLE, every
        )

    def current(self) -> DataFrame:
        """Return the active alerts as of the last committed micro-batch."""
        return self._table.read()

    @property
    def _table(self) -> VersionedTable:
        return self.lake.versioned(ALERTS_TABLE)


@dataclass(frozen=True)
class OrphanMonitor:
    """Track billing rows with no matching CRM customer, with running totals per customer ID.

    Each micro-batch writes only its own totals, so its cost doesn't grow with earlier batches.
    """

    lake: Lake

    def start(
        self, billing_df: DataFrame, crm_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start checking a cleaned billing stream against a snapshot of the current CRM IDs."""
        crm_ids_df = materialize(crm_df.select("customer_id").distinct())

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id)
            if not self._table.has(label):
                # Filter to this batch's customers first to avoid shuffling a large CRM table.
                batch_customers_df = materialize(
                    batch_df.select("customer_id").distinct()
                )
                matched_ids_df = materialize(
                    crm_ids_df.join(batch_customers_df, "customer_id", "left_semi")
                )
                orphans_df = skew_join(
                    batch_df, matched_ids_df, "customer_id", "left_anti"
                )
                stored_df = self.lake.append_batch(ORPHAN_ROWS_TABLE, label, orphans_df)
                row_totals_df = stored_df.select(
                    "customer_id", lit(1), "amount", *["received_on"] * 2
                )
                self._table.add(
                    _merge_orphan_totals(row_totals_df.toDF(*_ORPHAN_TOTALS_TYPES)),
                    label,
                )
                release(batch_customers_df, matched_ids_df)

        writer = billing_df.writeStream.foreachBatch(process_batch)
        return start_stream(writer, self.lake, ORPHAN_TOTALS_TABLE, every)

    def current(self) -> DataFrame:
        """Return the running totals per unmatched customer ID. Null IDs form a single group."""
        totals_df = _merge_orphan_totals(self._table.read_all(self._table.versions()))
        return totals_df.withColumn("total_amount", F.round("total_amount", 2))

    @property
    def _table(self) -> VersionedTable:
        return self.lake.versioned(ORPHAN_TOTALS_TABLE, to_ddl(_ORPHAN_TOTALS_TYPES))


def _merge_orphan_totals(partial_totals_df: DataFrame) -> DataFrame:
    return partial_totals_df.groupBy("customer_id").agg(
        F.sum("orphan_rows").alias("orphan_rows"),
        exact_sum("total_amount").alias("total_amount"),
        F.min("first_received_on").alias("first_received_on"),
        F.max("last_received_on").alias("last_received_on"),
    )


def start_cdc_stream(
    history: CustomerHistory, changes_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a CRM change stream into the stored table. Stale changes never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.merge(batch_df, batch_label(batch_id))

    return start_stream(
        changes_df.writeStream.foreachBatch(upsert_batch),
        history.lake,
        history.name,
        every,
    )
