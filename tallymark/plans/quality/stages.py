"""Data quality pipeline from raw files to gold. Stages share data only through stored tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymark.operators import drift
from tallymark.operators.reports import unpivot_metrics, union_with_label
from tallymark.plans.quality import (
    bronze,
    comparison,
    reconciliation,
    silver,
    triage,
    trust,
)
from tallymark.plans.quality.systems import SYSTEMS, System
from tallymark.sources.lake import Lake
from tallymark.sources.versions import validate_label

_METRICS_SCHEMA = "metric string, value double, run_id string"


@dataclass(frozen=True)
class QualityJob:
    """Data quality job whose stages can run independently once their upstream tables exist."""

    lake: Lake
    paths: Mapping[str, str] = field(default_factory=dict)
    systems: Sequence[System] = SYSTEMS
    multiline: bool = True
    tolerance: float = reconciliation.TOLERANCE
    limits: drift.DriftLimits = drift.DEFAULT_THRESHOLDS
    weights: trust.TrustWeights = trust.DEFAULT_WEIGHTS

    def ingest(self) -> DataFrame:
        """Ingest the CSV files into bronze."""
        return bronze.ingest(self.lake, self.paths, self.systems, self.multiline)

    def clean(self) -> DataFrame:
        """Clean the bronze tables and write them to silver."""
        return silver.standardize(self.lake, self.systems)

    def compare(self) -> DataFrame:
        """Compare the silver CRM and billing tables."""
        return comparison.compare(
            self.lake, self._silver("crm"), self._silver("billing")
        )

    def reconcile(self) -> DataFrame:
        """Write the gold daily reconciliation table from silver and return its summary."""
        billing = self._silver("billing")
        analytics = self._silver("analytics")
        daily_df = reconciliation.reconcile(
            self.lake, billing, analytics, self.tolerance
        )
        return reconciliation.summarize_reconciliation(daily_df)

    def trace(self) -> DataFrame:
        """Trace each flagged day to its source deliveries using gold and silver lineage."""
        daily_df = self.lake.read(reconciliation.DAILY_RECONCILIATION_TABLE)
        return reconciliation.trace_flagged_days(daily_df, self._silver("billing"))

    def score(self) -> DataFrame:
        """Write the gold drift and trust score tables from silver and return the trust score."""
        crm, billing, analytics = map(self._silver, ("crm", "billing", "analytics"))
        activity = trust.BillingActivity(billing)
        settings = (self.weights, self.tolerance, self.limits)
        score, *_ = self.lake.replace_all(
            {
                "gold/trust_score": trust.compute_trust_score(
                    crm, activity, analytics, *settings
                ),
                "gold/volume_drift": activity.volume_drift(self.limits),
                "gold/distribution_drift": activity.distribution_drift(self.limits),
            }
        )
        return score

    def quarantine(self) -> DataFrame:
        """Split silver billing rows into the gold trusted and quarantine tables."""
        return triage.quarantine(
            self.lake, self._silver("billing"), self._silver("crm")
        )

    def run(self, run_id: str | None = None) -> DataFrame:
        """Ingest, clean, compare and reconcile; return rows of ``stage``, ``metric`` and ``value``.

        Each stage ends by overwriting ``reports/<stage>`` with its metrics, partitioned by run id.
        Rerunning with the same id resumes an interrupted run after its last completed stage.
        """
        stages: dict[str, Callable[[], DataFrame]] = {
            "ingest": lambda: _select_dataset_metric(self.ingest(), "row_count"),
            "clean": lambda: _select_dataset_metric(self.clean(), "drift_detected"),
            "compare": lambda: unpivot_metrics(self.compare()),
            "reconcile": lambda: unpivot_metrics(self.reconcile()),
        }
        run_id = validate_label(run_id or uuid4().hex)
        for name in dropwhile(lambda name: self._finished(name, run_id), stages):
            metrics = stages[name]().withColumn("run_id", lit(run_id))
            self.lake.replace(f"reports/{name}", metrics, partition_by="run_id")
        reports = {
            name: self.lake.read(f"reports/{name}", schema=_METRICS_SCHEMA)
            for name in stages
        }
        return union_with_label("stage", reports).drop("run_id")

    def _finished(self, stage: str, run_id: str) -> bool:
        markers = (f"run_id={run_id}", "_SUCCESS")
        return all(self.lake.has(f"reports/{stage}/{marker}") for marker in markers)

    def _silver(self, system: str) -> DataFrame:
        return self.lake.read(f"silver/{system}")


def _select_dataset_metric(report: DataFrame, metric_col: str) -> DataFrame:
    return report.select("dataset", col(metric_col).cast("double")).toDF(
        "metric", "value"
    )
