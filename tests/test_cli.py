"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tallymark.cli import main
from tallymark.plans.customers.history import CustomerHistory
from tallymark.sources import tables
from tallymark.sources.csv_files import write_csv
from tallymark.streaming import layers, watches
from tests.raw_files import RAW_CSV_EXPORTS, write_raw_files
from tests.support import assert_rows, collect_rows, get_sample_dir, write_text


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv):
        main(list(map(str, argv)))
        return capsys.readouterr().out

    return run_cli


def test_each_quality_stage_runs_as_separate_command(run, lake):
    write_raw_files(lake)
    expected_output = {
        "ingest": "rows_with_lineage",
        "clean": "drift_detected",
        "compare": "33.33",
        "reconcile": "75.0",
        "trace": "has_lineage",
        "score": "trust_score",
        "quarantine": "superseded",
    }
    for command, text in expected_output.items():
        assert text in run(command, "--base", lake.base, "--format", "orc")


def test_streaming_billing_matches_batch_gold_table(run, lake):
    write_raw_files(lake)
    assert "mismatch_rate_pct" in run(
        "quality", "--base", lake.base, "--run-id", "today"
    )
    for _ in range(2):
        run("stream-billing", "--base", lake.base, "--input", lake.path("raw/billing"))
    batch_gold = collect_rows(lake.read("gold/daily_reconciliation"))
    assert_rows(watches.ReconciliationMonitor(lake).current(), batch_gold)
    assert watches.OrphanMonitor(lake).current().count() == 2
    assert lake.read(layers.DISTINCT_BILLING_TABLE).count() == 5


@pytest.mark.parametrize(
    ("command", "table", "shows"),
    [
        ("retail --unique-keys", tables.STORE_LINES, "customer_leaderboard"),
        ("shop --show 1000", tables.SHOP_ORDERS, "active_customers"),
        ("catalog", tables.PRODUCT_LISTINGS, "calculated_final_price"),
        ("prices", tables.PRICE_LIST, "total_items"),
        ("bonuses --tag spring", tables.EMPLOYEES, "spring"),
        (
            "publish-billing --label all --max-missing 0.1",
            tables.BILLING_TRANSACTIONS,
            "true",
        ),
        (
            "add-delivery --label all --single-line",
            tables.BILLING_TRANSACTIONS,
            "2024-12-",
        ),
    ],
)
def test_single_export_jobs_print_expected_output(
    spark, run, lake, command, table, shows
):
    write_csv(table.read(spark, get_sample_dir("sf0.001")), lake.path("raw"))
    assert shows in run(
        *command.split(), "--base", lake.base, "--input", lake.path("raw")
    )


def test_profile_and_landing_handle_unknown_schemas(run, lake):
    write_raw_files(lake)
    profile_output = run("profile", "--input", lake.path("raw/analytics"))
    assert "total_revenue  |3       |double" in profile_output
    assert "bad_value|2" in run(
        "landing", "--base", lake.base, "--input", lake.path("raw")
    )


def test_streaming_change_feed_after_batch_merge_changes_no_customers(
    run, lake, odd_tables
):
    assert "is_latest" in run(
        "merge-changes", "--base", lake.base, "--data", odd_tables
    )
    run("stream-changes", "--base", lake.base, "--data", odd_tables)
    assert (
        CustomerHistory(lake).describe().filter("is_latest").first().changed_customers
        == 0
    )


def test_reports_can_be_listed_and_stored(spark, run, tmp_path):
    assert "category_kpis" in run("list")
    run(
        "report",
        "filtered_extracts",
        "--data",
        get_sample_dir("sf0.001"),
        "--output",
        tmp_path,
    )
    counts_df = spark.read.parquet(str(tmp_path / "filtered_extracts")).select(
        "selection", "row_count"
    )
    west_df = spark.read.parquet(str(tmp_path / "retail/extracts/west"))
    assert_rows(
        west_df.groupBy("region").count(), [("West", dict(counts_df.collect())["west"])]
    )


def test_supports_string_ids(run, lake):
    write_raw_files(lake)
    billing_csv = RAW_CSV_EXPORTS["billing"].replace("11,9,", "T-11,C-0009,")
    write_text(Path(lake.path("raw/billing/export.csv")), billing_csv)
    assert "33.33" in run("quality", "--base", lake.base, "--text-ids")
    assert_rows(
        lake.read("silver/orphan_billing").select("customer_id"), [("C-0009",), (None,)]
    )


def test_jobs_accept_billing_without_received_on_column(run, lake):
    write_raw_files(lake)
    csv_without_received_on = re.sub(
        r",[^,]*$", "", RAW_CSV_EXPORTS["billing"].strip(), flags=re.MULTILINE
    )
    write_text(Path(lake.path("raw/billing/export.csv")), csv_without_received_on)
    base_args = ("--base", lake.base)
    input_args = ("--input", lake.path("raw/billing"))
    run("ingest", *base_args)
    assert "true" not in run("clean", *base_args)
    assert "trusted" in run("quarantine", *base_args)
    assert "2024-03-01" in run(
        "add-delivery", *base_args, *input_args, "--label", "march"
    )
    run("stream-billing", *base_args, *input_args)
    assert watches.OrphanMonitor(lake).current().count() == 2


@pytest.mark.parametrize(
    ("argv", "complaint"),
    [
        (["ingest", "--source", "erp=somewhere"], "one of crm, billing, analytics"),
        (["score", "--weights", '{"stability": 0.5}'], "sum to 1"),
        (["score", "--limits", '{"z": 4}'], "'z'"),
    ],
)
def test_invalid_options_fail_fast(run, capsys, argv, complaint):
    with pytest.raises(SystemExit):
        run(*argv, "--base", "anywhere")
    assert complaint in capsys.readouterr().err
