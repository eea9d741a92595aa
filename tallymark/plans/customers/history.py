"""Versioned CRM table, with one queryable version per batch of changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.arithmetic import total
from tallymark.operators.cleaning import with_absent_columns
from tallymark.operators.merge import upsert
from tallymark.operators.ranking import with_row_numbers
from tallymark.operators.reports import union_by_name
from tallymark.operators.skew import skew_join
from tallymark.session import estimate_size_bytes
from tallymark.sources.lake import Lake, batch_table_name
from tallymark.sources.scratch import materialize
from tallymark.sources.tables import CRM_CUSTOMERS, CRM_UPDATES, to_ddl
from tallymark.sources.versions import Version, VersionedTable

# Changes are ordered by change timestamp, then by their sequence number in the feed.
_SEQUENCE_COLUMNS = ("changed_at", "change_id")
_ROW_TYPES = {
    name: CRM_UPDATES.types[name]
    for name in (*CRM_CUSTOMERS.columns, *_SEQUENCE_COLUMNS)
}
_CHANGE_LOG_TYPES = {**_ROW_TYPES, "batch_no": "int"}


def apply_crm_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into raw CRM rows, keeping each row's change timestamp and id, if any."""
    return upsert(
        with_absent_columns(customers, _ROW_TYPES).select(*_ROW_TYPES),
        changes,
        "customer_id",
        _SEQUENCE_COLUMNS,
    )


@dataclass(frozen=True)
class CustomerHistory:
    """Append-only history in which version 0 is a full export and later versions store deltas.

    Reads apply the changes to the last snapshot. Every ``snapshot_every`` versions, a new snapshot
    is written if the pending changes have reached half the size of the last one. The amortized
    cost of a merge is therefore proportional to the size of its changes.
    """

    lake: Lake
    name: str = "crm"
    snapshot_every: int = 16

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._log.versions()

    def start_from(self, export: DataFrame) -> None:
        """Store a full export as version 0, unless the history is already initialized."""
        if not self.versions():
            self._add(export, "export")

    def merge(self, changes: DataFrame, label: str) -> None:
        """Commit the changes as a new version, also quarantining those without a customer id.

        ``label`` is the batch's idempotency key: merging the same label again is a no-op.
        """
        if self._log.has(label):
            return
        if not self._log.has("export"):
            raise LookupError(f"{self.name} has no export yet to merge changes into")
        rejected = changes.filter(col("customer_id").isNull())
        self.lake.replace(
            batch_table_name(f"{self.name}/rejected_changes", label), rejected
        )
        if self._add(changes, label) % self.snapshot_every == 0:
            base_df, pending_changes = self._base_and_changes()
            if 2 * estimate_size_bytes(pending_changes) >= estimate_size_bytes(base_df):
                self.snapshot()

    def merge_batches(self, change_feed: DataFrame) -> None:
        """Commit a version for each ``batch_no`` that has changes not yet in the history.

        Late-arriving rows for an already merged batch therefore create an additional version.
        """
        merged_ids = (
            self._log.read_all(self.versions()[1:]).select("change_id").distinct()
        )
        new_changes = skew_join(change_feed, merged_ids, "change_id", "left_anti")
        new_changes = materialize(new_changes, partition_by="batch_no")
        batch_numbers = sorted(new_changes.select("batch_no").distinct().collect())
        for version, (batch_no,) in enumerate(batch_numbers, len(self.versions())):
            self.merge(
                new_changes.filter(col("batch_no") == batch_no),
                f"batch_{batch_no}-as-{version}",
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Return raw CRM rows and their change metadata at a version (the latest by default).

        ``action`` records how the changes since the last snapshot, or the export, affected the row.
        """
        return apply_crm_changes(*self._base_and_changes(version))

    def snapshot(self) -> DataFrame:
        """Write and return a full snapshot of the latest version as the base for later reads."""
        self._snapshots.add(self.read(), str(self.versions()[-1].number))
        return self._snapshots.read()

    def as_of(self, batch_no: int) -> DataFrame:
        """Return CRM rows with all stored changes through ``batch_no``, in any arrival order."""
        changes = self._log.read_all(self.versions()[1:]).filter(
            col("batch_no") <= batch_no
        )
        return apply_crm_changes(self._log.read(0), changes).select(
            *CRM_CUSTOMERS.columns
        )

    def describe(self) -> DataFrame:
        """Count each version's rows, customers, and customers changed since the previous version.

        A single pass over the log tracks each customer across the versions that affect them.
        """
        versions = self.versions()
        has_id = col("customer_id").isNotNull()
        is_initial = col("version") == 0
        content_hash = xxhash64(to_json(struct(*CRM_CUSTOMERS.columns)))
        customer_versions = (
            self._log.read_all(versions)
            .filter(has_id | is_initial)
            .groupBy("customer_id", "version")
            .agg(
                when(is_initial, count("*")).otherwise(1).alias("rows"),
                F.max(struct(*_SEQUENCE_COLUMNS, content_hash.alias("content"))).alias(
                    "newest"
                ),
                (is_initial & (F.min(content_hash) != F.max(content_hash))).alias(
                    "varied"
                ),
            )
        )
        customer_window = Window.partitionBy("customer_id").orderBy("version")
        customer_versions = customer_versions.withColumn(
            "content", F.max("newest").over(customer_window).content
        )
        previous = lag(struct("rows", "content", "varied")).over(customer_window)
        has_changed = (
            previous.isNull() | previous.varied | (previous.content != col("content"))
        )
        count_deltas = customer_versions.select(
            "version",
            (col("rows") - zeroifnull(previous.rows)).alias("rows"),
            (has_id & previous.isNull()).cast("int").alias("customers"),
            (~is_initial & has_changed).cast("int").alias("changed"),
        )
        all_versions = self.lake.spark.range(0, len(versions), 1, 1).selectExpr(
            "int(id) AS version"
        )
        sum_exprs = (
            total(name).alias(name) for name in ("rows", "customers", "changed")
        )
        cumulative_window = Window.partitionBy(lit(0)).orderBy("version")
        return (
            union_by_name([count_deltas, all_versions])
            .groupBy("version")
            .agg(*sum_exprs)
            .select(
                "version",
                F.sum("rows").over(cumulative_window).alias("row_count"),
                F.sum("customers").over(cumulative_window).alias("distinct_customers"),
                col("changed").alias("changed_customers"),
                (col("version") == len(versions) - 1).alias("is_latest"),
            )
        )

    @property
    def _log(self) -> VersionedTable:
        return self.lake.versioned(
            f"{self.name}/log", to_ddl({**_CHANGE_LOG_TYPES, "version": "int"})
        )

    @property
    def _snapshots(self) -> VersionedTable:
        """Full snapshots, each labelled with the log version it captures."""
        schema = to_ddl({**_ROW_TYPES, "action": "string"})
        return self.lake.versioned(f"{self.name}/snapshots", schema)

    def _add(self, df: DataFrame, label: str) -> int:
        version = len(self.versions())
        log_entries = with_absent_columns(df, _CHANGE_LOG_TYPES).select(
            *_CHANGE_LOG_TYPES, lit(version).alias("version")
        )
        self._log.add(log_entries, label)
        return version

    def _base_and_changes(
        self, version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the last snapshot or export at or before a version, and the changes to reach it."""
        versions = self.versions()
        version = len(versions) - 1 if version is None else version
        if not 0 <= version < len(versions):
            raise LookupError(f"{self.name} has no finished version {version}")
        prior_snapshots = [
            snapshot
            for snapshot in self._snapshots.versions()
            if int(snapshot.label) <= version
        ]
        base_version = int(prior_snapshots[-1].label) if prior_snapshots else 0
        base_df = (
            self._snapshots.read(prior_snapshots[-1].number)
            if prior_snapshots
            else self._log.read(0)
        )
        return base_df, self._log.read_all(versions[base_version + 1 : version + 1])


def build_scd2_history(change_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer changes, with a null ``valid_to`` on current rows.

    Versions show what was known after each batch, whereas this history uses event time and includes
    late-arriving changes. The next change is found by a self-join on the revision number, because
    ``lead`` would put all changes for a hot customer key in one task.
    """
    changes = change_feed.dropna(subset="customer_id").select(*_ROW_TYPES).distinct()
    revisions = with_row_numbers(
        changes, list(map(col, _SEQUENCE_COLUMNS)), "revision", ["customer_id"]
    )
    end_times = revisions.selectExpr(
        "customer_id", "revision - 1 AS revision", "changed_at AS valid_to"
    )
    return revisions.join(end_times, ["customer_id", "revision"], "left").select(
        *CRM_CUSTOMERS.columns,
        "revision",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
