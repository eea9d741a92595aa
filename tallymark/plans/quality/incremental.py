"""Daily billing metrics, updated incrementally with each batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit, try_divide

from tallymark.functions.arithmetic import exact_sum, total
from tallymark.operators.reports import union_with_label, union_by_name
from tallymark.plans.quality.billing import completed, is_late, quarter_label
from tallymark.sources.lake import Lake
from tallymark.sources.partitioned_log import PartitionedLog, date_partition
from tallymark.sources.scratch import materialize, release

_DAILY_SCHEMA = """
    date date, customers bigint, revenue double, amounts bigint,
    late_rows bigint, last_received_on date
"""
_DATE_CUSTOMER_KEY = ["date", "customer_id"]


class IncrementalDailyMetrics:
    """A table of daily metrics into which cleaned billing batches are merged.

    Sums and counts are additive. Distinct customer counts are not, so paying customers are also
    stored by date. Each batch reads only the affected dates and counts the customers new to them.
    """

    def __init__(self, lake: Lake, name: str = "gold/daily_billing") -> None:
        self._payers = PartitionedLog(lake, f"{name}/payers")
        self._days = lake.versioned(f"{name}/days", _DAILY_SCHEMA)
        # Used both to aggregate rows per customer and to merge those into the stored daily totals.
        self._totals = [
            exact_sum("revenue").alias("revenue"),
            total("amounts").alias("amounts"),
            total("late_rows").alias("late_rows"),
            F.max("last_received_on").alias("last_received_on"),
        ]

    def figures(self) -> DataFrame:
        """Return the metrics per date across all batches applied so far."""
        return self._days.read().select(
            "date",
            col("customers").alias("billing_total_customers"),
            col("revenue").alias("billing_total_revenue"),
            try_divide("revenue", "amounts").alias("billing_avg_transaction"),
            "late_rows",
            "last_received_on",
        )

    def apply(self, batches: Mapping[str, DataFrame]) -> None:
        """Merge labelled batches in order, updating past dates for late-arriving rows.

        Each batch creates a new table version. Labels that were already applied are skipped,
        so an interrupted run can be safely restarted.
        """
        pending = {
            label: df for label, df in batches.items() if not self._days.has(label)
        }
        if pending:
            self._merge(
                self._payers_of(union_with_label("batch", pending)), list(pending)
            )

    def apply_by_quarter(self, billing: DataFrame) -> None:
        """Backfill historical rows as one batch per calendar quarter, reading them only once."""
        customer_totals = self._payers_of(billing.withColumn("batch", quarter_label()))
        labels = sorted(
            label for (label,) in customer_totals.select("batch").distinct().collect()
        )
        self._merge(
            customer_totals, [label for label in labels if not self._days.has(label)]
        )

    def _payers_of(self, batches: DataFrame) -> DataFrame:
        """Aggregate and materialize totals per batch, date and customer."""
        payments = completed(batches).select(
            "batch",
            col("transaction_date").alias("date"),
            "customer_id",
            col("amount").alias("revenue"),
            col("amount").isNotNull().cast("int").alias("amounts"),
            is_late().cast("int").alias("late_rows"),
            col("received_on").alias("last_received_on"),
        )
        return materialize(
            payments.groupBy("batch", *_DATE_CUSTOMER_KEY).agg(*self._totals)
        )

    def _merge(self, customer_totals: DataFrame, labels: Sequence[str]) -> None:
        if not labels:
            return
        pending_totals = customer_totals.filter(col("batch").isin(*labels))
        new_keys = materialize(self._newcomers(pending_totals, labels))
        self._payers.append(new_keys.withColumn("part", date_partition(col("date"))))

        aggregates = [total("customers").alias("customers"), *self._totals]
        deltas = union_by_name(
            [pending_totals, new_keys.withColumn("customers", lit(1))]
        )
        deltas = materialize(deltas.groupBy("batch", "date").agg(*aggregates))
        for label in labels:
            combined = union_by_name(
                [self._days.read(), deltas.filter(col("batch") == label)]
            )
            self._days.add(combined.groupBy("date").agg(*aggregates), label)
        release(customer_totals, new_keys, deltas)

    def _newcomers(self, totals: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Return the new (date, customer) keys, each with the first batch that contains it."""
        order = lit(list(labels))
        first_batch = element_at(
            order, F.min(array_position(order, col("batch"))).cast("int")
        )
        first_seen = (
            totals.dropna(subset=_DATE_CUSTOMER_KEY)
            .groupBy(*_DATE_CUSTOMER_KEY)
            .agg(first_batch.alias("batch"))
        )
        applied = {version.label for version in self._days.versions()}
        partition_rows = (
            totals.select(date_partition(col("date"))).distinct().collect()
            if applied
            else ()
        )
        keys = totals.select(*_DATE_CUSTOMER_KEY)
        partitions = (part for (part,) in partition_rows)
        history = self._payers.read(partitions, applied.__contains__, keys.schema)
        if history is None:
            return first_seen
        # For a small batch, the semi join avoids shuffling the history of the affected dates.
        return first_seen.join(
            history.join(keys, _DATE_CUSTOMER_KEY, "left_semi"),
            _DATE_CUSTOMER_KEY,
            "left_anti",
        )
