"""Tests for scans and shuffles in report query plans."""

import re

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tallymark.registry import reports
from tallymark.sources.tables import BILLING_TRANSACTIONS, Table
from tests.support import get_physical_plan, get_sample_dir


def get_report_plan(spark, name):
    return get_physical_plan(reports()[name](spark, get_sample_dir("sf0.001")))


def scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan_text)
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "daily_billing_kpis",
            [{"customer_id", "amount", "transaction_date", "status"}],
        ),
        ("inactive_customers", [{"customer_id"}, {"customer_id"}]),
        ("monthly_sales_trend", [{"order_date", "sales"}]),
        ("monthly_active_customers", [{"customer", "order_date"}]),
        ("approx_describe", [{"amount", "status"}]),
    ],
)
def test_unused_columns_are_pruned(spark, name, columns):
    assert scanned_columns(get_report_plan(spark, name)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_billing_kpis", "EqualTo(status,completed)"),
        ("bonus_awards", "GreaterThan(age,25)"),
    ],
)
def test_filters_are_pushed_down(spark, name, pushed):
    assert pushed in get_report_plan(spark, name)


@pytest.mark.parametrize(
    "name",
    [
        "profile_columns",
        "approx_column_cardinality",
        "most_frequent_values",
        "sales_pivot",
    ],
)
def test_multi_column_profiles_use_single_scan(spark, name):
    assert len(scanned_columns(get_report_plan(spark, name))) == 1


@pytest.mark.parametrize("name", ["clean_crm", "clean_billing", "schema_drift"])
def test_row_level_reports_do_not_shuffle(spark, name):
    assert "Exchange" not in get_report_plan(spark, name)


def test_catalog_shuffle_key_uses_digest_instead_of_long_text(spark):
    (shuffle,) = re.findall(
        r"hashpartitioning\(.*", get_report_plan(spark, "catalog_price_check")
    )
    assert "_digest" in shuffle and "what_customers_said" not in shuffle


@pytest.mark.parametrize("name", ["orphan_records", "enrich_orders", "top_customers"])
def test_broadcast_is_not_forced_for_unbounded_tables(spark, no_broadcast, name):
    assert "Broadcast" not in get_report_plan(spark, name)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("approx_frequent_customers", 1),
        ("approx_quantile_drift", 1),
        ("guarded_table_refresh", 1),
        ("incremental_daily_kpis", 1),
        ("trust_score", 2),
        ("crm_billing_comparison", 3),
        ("trusted_billing", 3),
    ],
)
def test_billing_scan_count_across_jobs(
    spark, odd_tables, no_broadcast, monkeypatch, name, scans
):
    row_count = BILLING_TRANSACTIONS.read(spark, odd_tables).count()
    rows_read = spark.sparkContext.accumulator(0)

    @pandas_udf("boolean")
    def count_rows(values: pd.Series) -> pd.Series:
        rows_read.add(len(values))
        return pd.Series(True, values.index)

    def read_and_count(table, *args, read=Table.read):
        df = read(table, *args)
        counting_filter = count_rows.asNondeterministic()("status")
        return df.where(counting_filter) if table is BILLING_TRANSACTIONS else df

    monkeypatch.setattr(Table, "read", read_and_count)
    reports()[name](spark, odd_tables).collect()
    assert rows_read.value == scans * row_count


def test_republishing_reuses_database(spark, odd_tables, tmp_path):
    before = {database.name for database in spark.catalog.listDatabases()}
    row_counts = [
        reports()["order_lines"](spark, data_dir, str(tmp_path), "twice").count()
        for data_dir in (get_sample_dir("sf0.001"), odd_tables)
    ]
    assert {database.name for database in spark.catalog.listDatabases()} - before == {
        "twice"
    }
    assert row_counts[0] != row_counts[1] == spark.table("twice.orders").count()
