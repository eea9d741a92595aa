"""Write-audit-publish for the downstream billing table: only complete, valid exports replace it."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, isnull, lit

from tallymark.functions.arithmetic import exact_sum
from tallymark.plans.quality.billing import quarter_label
from tallymark.sources.lake import Lake
from tallymark.sources.scratch import materialize
from tallymark.sources.versions import VersionedTable

# Maximum fraction of an export's rows that may have a null amount.
MAX_MISSING_RATIO = 0.02

_ATTEMPT_SCHEMA = """
    export string, row_count bigint, missing_amount_rows bigint, published boolean,
    live_rows bigint, live_last_received_on date, live_amount double
"""


class _PublishRejectedError(Exception):
    """Raised to prevent a staged export from replacing the published table."""


@dataclass(frozen=True)
class BillingPublisher:
    """Publishes to ``<name>/rows``, logging refreshes alongside in ``attempts`` and ``failures``."""

    lake: Lake
    name: str = "published/billing"
    max_missing: float = MAX_MISSING_RATIO

    def read(self) -> DataFrame:
        """Read the most recently published export."""
        return self.lake.read(f"{self.name}/rows")

    def attempts(self) -> DataFrame:
        """Return each export's audit result and the published table's metrics just afterwards."""
        return self._attempts.read_all(self._attempts.versions())

    def refresh(self, export: DataFrame, label: str) -> None:
        """Publish a cleaned export unless it has too many null amounts or was already audited.

        Metrics are collected during the staging write, so the export is read only once. If the
        write fails, the error is logged and re-raised, and the export can be retried.
        """
        if self._attempts.has(label):
            return
        table = f"{self.name}/rows"
        observation = Observation()
        counts = {
            "row_count": F.count("*"),
            "missing_amount_rows": count_if(isnull("amount")),
        }
        observed_df = export.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )

        def check_missing_ratio() -> None:
            if (
                observation.get["missing_amount_rows"]
                / max(observation.get["row_count"], 1)
                > self.max_missing
            ):
                raise _PublishRejectedError

        published = True
        try:
            self.lake.replace(table, observed_df, check=check_missing_ratio)
        except _PublishRejectedError:
            published = False
        except Exception as error:
            self._log_failure(label, error)
            raise
        live_df = (
            self.lake.read(table, export.schema)
            if self.lake.has(table)
            else export.limit(0)
        )
        attempt = live_df.agg(
            lit(label).alias("export"),
            *(lit(observation.get[name]).cast("bigint").alias(name) for name in counts),
            lit(published).alias("published"),
            F.count("*").alias("live_rows"),
            F.max("received_on").alias("live_last_received_on"),
            exact_sum("amount").alias("live_amount"),
        )
        self._attempts.add(attempt, label)

    def refresh_by_quarter(self, billing: DataFrame) -> None:
        """Replay historical rows as one export per calendar quarter, oldest first."""
        quarters = materialize(
            billing.withColumn("export", quarter_label()), partition_by="export"
        )
        for (label,) in sorted(quarters.select("export").distinct().collect()):
            self.refresh(quarters.filter(col("export") == label).drop("export"), label)

    @property
    def _attempts(self) -> VersionedTable:
        return self.lake.versioned(f"{self.name}/attempts", _ATTEMPT_SCHEMA)

    def _log_failure(self, label: str, error: Exception) -> None:
        failure = self.lake.spark.range(0, 1, 1, 1).select(
            lit(label).alias("export"),
            current_timestamp().alias("failed_at"),
            lit(str(error)).alias("error"),
        )
        self.lake.append_batch(f"{self.name}/failures", uuid4().hex, failure)
