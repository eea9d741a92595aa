"""End-to-end tests for the quality job, from raw CSV to gold. Customer data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymark.plans.quality import comparison, reconciliation
from tallymark.plans.quality.drilldowns import rows_per_source_file
from tallymark.plans.quality.stages import QualityJob
from tallymark.plans.quality.systems import SYSTEMS
from tallymark.plans.quality.trust import TrustWeights
from tests.raw_files import RAW_CSV_EXPORTS, write_raw_files
from tests.support import assert_rows, create_dataframe, collect_rows, write_text

METRICS = {
    "ingest": {"crm": 4, "billing": 6, "analytics": 3},
    "clean": {"crm": 0, "billing": 1, "analytics": 0},
    "compare": {
        "crm_row_count": 4,
        "billing_row_count": 6,
        "crm_duplicate_customer_ids": 1,
        "billing_duplicate_transaction_ids": 1,
        "billing_orphan_records": 2,
        "billing_orphan_pct": 33.33,
        "crm_customers_with_no_transactions": 2,
        "crm_missing_email": 2,
        "crm_missing_city": 1,
        "billing_missing_amount": 1,
    },
    "reconcile": {
        "days_compared": 4,
        "days_missing_in_analytics": 1,
        "days_missing_in_billing": 1,
        "days_with_mismatch": 3,
        "mismatch_rate_pct": 75,
        "avg_revenue_diff_pct": 25,
    },
}
EXPECTED_METRIC_ROWS = [
    (stage, metric, float(value))
    for stage, stage_metrics in METRICS.items()
    for metric, value in stage_metrics.items()
]


@pytest.fixture
def job(lake):
    write_raw_files(lake)
    return QualityJob(lake)


def test_bronze_preserves_raw_values_and_source_file(job):
    assert_rows(
        job.ingest().select("dataset", "row_count", "rows_with_lineage"),
        [("crm", 4, 4), ("billing", 6, 6), ("analytics", 3, 3)],
    )
    row = job.lake.read("bronze/crm").filter("customer_id = 2").first()
    assert row[:5] == ("2", 'Quill, "Odo"\nc/o desk', "N/A", " 2020-01-02 ", " N/A")
    assert row._source_file.endswith("raw/crm/export.csv")


def test_invalid_ids_and_truncated_records_do_not_fail_job(job):
    # These records are intentionally malformed.
    path = Path(job.lake.path("raw/billing/export.csv"))
    write_text(
        path, RAW_CSV_EXPORTS["billing"] + "14,N/A,5,2024-03-01,failed,soon\n15,1\n"
    )
    assert (
        job.run().filter("stage = 'ingest' AND metric = 'billing'").first().value == 8
    )
    assert job.lake.read("bronze/billing").filter("customer_id = 'N/A'").count() == 1
    assert_rows(job.lake.read("damaged/billing").select("_damaged_text"), [("15,1",)])
    silver_df = job.lake.read("silver/billing").filter("transaction_id > 13")
    assert_rows(
        silver_df.select("customer_id", "received_on"), [(None, None), (1, None)]
    )

    write_text(path, RAW_CSV_EXPORTS["billing"])
    job.ingest()
    assert job.lake.read("damaged/billing").isEmpty()


def test_flagged_days_are_traced_to_source_files(job):
    job.run()
    files = (
        job.lake.read(reconciliation.DAILY_RECONCILIATION_TABLE)
        .select("_source_file")
        .dropna()
        .collect()
    )
    assert len(files) == 3 and all(
        file.endswith("raw/analytics/export.csv") for (file,) in files
    )
    assert_rows(
        job.trace().selectExpr("day(date)", "delivery", "revenue", "has_lineage"),
        [
            (2, "analytics", 30.0, True),
            (2, "billing", 20.0, True),
            (3, "billing", 5.0, True),
            (5, "analytics", 8.0, True),
        ],
    )


def test_lineage_row_counts_match_parquet_metadata(spark, odd_tables):
    expected = [
        (system.name, f"file:{path}", row_count)
        for system in SYSTEMS
        for path in Path(system.export.path(odd_tables)).glob("*.parquet")
        if (row_count := pq.read_metadata(path).num_rows)
    ]
    assert_rows(rows_per_source_file(spark, odd_tables), expected)


def test_job_is_idempotent(job):
    for _ in range(2):
        assert_rows(job.run(), EXPECTED_METRIC_ROWS)
    assert_rows(
        job.lake.read(comparison.ORPHANS_TABLE).select("transaction_id"), [(11,), (12,)]
    )
    assert_rows(job.lake.read(comparison.DUPLICATE_CRM_IDS_TABLE), [(1, 2)])
    assert job.lake.read(reconciliation.DAILY_RECONCILIATION_TABLE).count() == 4
    assert {"_ingested_at", "_source_file"} < set(
        job.lake.read("silver/billing").columns
    )


def test_interrupted_run_resumes_after_last_completed_stage(job, monkeypatch):
    def interrupt(self):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(QualityJob, "compare", interrupt)
        job.run("monday")
    monkeypatch.setattr(QualityJob, "ingest", interrupt)
    monkeypatch.setattr(QualityJob, "clean", interrupt)
    assert_rows(job.run("monday"), EXPECTED_METRIC_ROWS)


def test_schema_drift_is_reported_without_failing_job(job, tmp_path, caplog):
    crm_path = write_text(
        tmp_path / "crm.csv", "name,customer_id,Email,_no,tier\nA,1,N/A,1,gold\n"
    )
    job = QualityJob(job.lake, {"crm": crm_path})
    job.ingest()
    report_df = job.clean().filter("dataset = 'crm'")
    assert collect_rows(report_df.drop("dataset", "expected_columns")) == [
        (
            "name,customer_id,Email,tier",
            "email,signup_date,city",
            "Email,tier",
            True,
            1,
            3,
        )
    ]
    assert "crm drifted" in caplog.text
    assert job.compare().first().crm_missing_email == 1


def test_scoring_and_quarantine_read_from_silver(job):
    job.ingest()
    job.clean()
    subscores = 1 - 4 / 14, 1 - 2 / 10, 1 - (2 / 6 + 3 / 4) / 2
    score = (
        100 * (0.30 * subscores[0] + 0.20 * subscores[1] + 0.35 * subscores[2]) / 0.85
    )
    assert_rows(job.score(), [(*subscores, None, score)])
    assert job.lake.read("gold/volume_drift").count() == 3

    job.quarantine()
    assert_rows(
        job.lake.read("gold/billing/table=trusted").select("transaction_id"), [(10,)]
    )
    assert_rows(
        job.lake.read("gold/billing/table=quarantine").select(
            "transaction_id", "verdict"
        ),
        [
            (10, "superseded"),
            (11, "orphan"),
            (12, "orphan"),
            (13, "no_amount"),
            (None, "no_id"),
        ],
    )


@pytest.mark.parametrize("weights", [(0.3, 0.2, 0.35, 0.2), (1.5, -0.5, 0, 0)])
def test_invalid_trust_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        TrustWeights(*weights)


@pytest.mark.parametrize(
    ("reported", "billed", "flagged", "verdict"),
    [
        ((1, 102.0, 100.0), (1, 100.0, 100.0), False, "ok"),
        ((1, 102.01, 100.0), (1, 100.0, 100.0), True, "mismatch"),
        ((1, None, 100.0), (1, 100.0, 100.0), False, "incomplete"),
        ((1, 50.0, 50.0), (1, 0.0, 0.0), False, "mismatch"),
        ((None, 100.0, 100.0), (1, 100.0, 100.0), True, "incomplete"),
    ],
)
def test_strict_reconciliation_detects_unflagged_issues(
    spark, reported, billed, flagged, verdict
):
    day = date(2024, 1, 1)
    analytics_df = create_dataframe(
        spark,
        [(day, *reported)],
        "date date, total_customers int, total_revenue double, avg_transaction double",
    )
    billing_df = create_dataframe(
        spark,
        [(day, 1, *billed)],
        "date date, billing_rows bigint, billing_total_customers bigint, "
        "billing_total_revenue double, billing_avg_transaction double",
    )
    assert (
        reconciliation.compare_daily_metrics(billing_df, analytics_df)
        .first()
        .mismatch_flag
        is flagged
    )
    assert (
        reconciliation.reconcile_strict(billing_df, analytics_df).first().verdict
        == verdict
    )
