"""Tests for incremental daily metrics and versioned CRM history."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tallymark.operators.comparison import row_differences
from tallymark.plans.customers.history import CustomerHistory
from tallymark.plans.quality.incremental import IncrementalDailyMetrics
from tallymark.plans.quality.publishing import BillingPublisher
from tallymark.sources.tables import CRM_CUSTOMERS, CRM_UPDATES
from tallymark.sources.versions import VersionedTable
from tests.support import assert_rows, create_dataframe, collect_rows

FIRST = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
LATER = date(2024, 5, 1)


def delivery(spark, received_on, *payments):
    return create_dataframe(
        spark,
        [(*payment, "completed", received_on) for payment in payments],
        "customer_id bigint, amount double, transaction_date date, status string, received_on date",
    )


def stop(*args):
    raise InterruptedError


def test_late_rows_update_daily_metrics_idempotently(spark, lake, monkeypatch):
    deliveries = {
        "march": delivery(
            spark, SECOND, (1, 10.0, FIRST), (None, 2.0, FIRST), (1, None, SECOND)
        ),
        "april": delivery(spark, LATER),
        "may": delivery(spark, LATER, (1, 5.0, FIRST), (2, 3.0, FIRST), (2, 1.0, None)),
    }
    IncrementalDailyMetrics(lake).apply({"march": deliveries["march"]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "add", stop)
        IncrementalDailyMetrics(lake).apply(deliveries)
    assert_rows(
        IncrementalDailyMetrics(lake).figures().select("billing_total_revenue"),
        [(12.0,), (None,)],
    )

    for _ in range(2):
        IncrementalDailyMetrics(lake).apply(deliveries)
    assert_rows(
        IncrementalDailyMetrics(lake).figures(),
        [(FIRST, 2, 20.0, 5.0, 2, LATER), (SECOND, 1, None, None, 0, SECOND)],
    )


def test_customers_are_deduplicated_on_boundary_dates(spark, lake):
    payments = [(1, 1.0, day) for day in (date.min, date(1582, 10, 10), date.max)]
    metrics = IncrementalDailyMetrics(lake)
    metrics.apply(
        {label: delivery(spark, LATER, *payments) for label in ("first", "again")}
    )
    assert_rows(metrics.figures().select("billing_total_customers"), [(1,)] * 3)


def test_apply_by_quarter_raises_on_null_received_on(spark, lake):
    with pytest.raises(Exception, match="belong to no quarter"):
        IncrementalDailyMetrics(lake).apply_by_quarter(
            delivery(spark, None, (1, 1.0, FIRST))
        )


def test_publishes_only_complete_and_valid_exports(spark, lake):
    publisher = BillingPublisher(lake, max_missing=0.5)
    valid_df = delivery(spark, SECOND, (1, 2.0, FIRST), (2, None, FIRST))
    publisher.refresh(delivery(spark, FIRST, (1, None, FIRST)), "poor")
    publisher.refresh(valid_df, "good")
    with pytest.raises(Exception, match="cut off by the test"):
        publisher.refresh(
            valid_df.withColumn(
                "status", expr("string(raise_error('cut off by the test'))")
            ),
            "next",
        )
    publisher.refresh(delivery(spark, LATER, (1, None, FIRST)), "poor-again")
    assert_rows(publisher.read(), collect_rows(valid_df))

    publisher.refresh(delivery(spark, LATER, (3, 7.0, FIRST)), "next")
    publisher.refresh(valid_df, "good")
    assert_rows(lake.read("published/billing/failures").select("export"), [("next",)])
    assert_rows(
        publisher.attempts(),
        [
            ("poor", 1, 1, False, 0, None, None),
            ("good", 2, 1, True, 2, SECOND, 2.0),
            ("poor-again", 1, 1, False, 2, SECOND, 2.0),
            ("next", 1, 0, True, 1, LATER, 7.0),
        ],
    )


@pytest.fixture
def history(spark, lake):
    rows = [
        (1, "old"),
        (1, "older"),
        (2, "same"),
        (3, "idle"),
        (3, "idle"),
        (None, "no id"),
    ]
    history = CustomerHistory(lake)
    history.start_from(
        create_dataframe(spark, rows, "customer_id bigint, name string").coalesce(1)
    )
    return history


@pytest.fixture
def feed(spark):
    changes = [(1, 5, 1, "new"), (1, 5, 2, "same"), (1, 5, None, "lost")]
    changes += [(3, 4, 1, "stale"), (3, 6, 4, "joined")]
    rows = [
        (i, batch_no, datetime(2025, 1, day), customer_id, name, None, None, None)
        for i, (batch_no, day, customer_id, name) in enumerate(changes)
    ]
    return create_dataframe(spark, rows + rows[:1], CRM_UPDATES.schema)


def test_out_of_order_change_does_not_overwrite_newer_record(history, feed):
    history.merge_batches(feed.filter("batch_no = 1"))
    history.snapshot()
    history.merge_batches(feed)
    assert_rows(
        history.read().select("customer_id", "name", "action").distinct(),
        [
            (1, "new", "kept"),
            (2, "same", "kept"),
            (3, "idle", "kept"),
            (4, "joined", "inserted"),
            (None, "no id", "kept"),
        ],
    )
    assert_rows(
        history.describe(),
        [(0, 6, 3, 0, False), (1, 5, 3, 1, False), (2, 6, 4, 1, True)],
    )
    assert_rows(history.lake.read("crm/rejected_changes").select("name"), [("lost",)])
    assert_rows(row_differences(history.as_of(1), history.as_of(2)), [])
    first_batch_diff_df = row_differences(history.as_of(0), history.as_of(1))
    assert_rows(
        first_batch_diff_df.select("name", "copies_before", "copies_after"),
        [("old", 1, 0), ("older", 1, 0), ("new", 0, 1)],
    )


def test_interrupted_merge_leaves_table_readable_and_can_resume(
    history, feed, monkeypatch
):
    history.merge_batches(feed.filter("batch_no = 1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "add", stop)
        history.merge_batches(feed)
    assert history.read().count() == 5

    history.merge_batches(feed)
    history.merge(feed, "everything-again")
    assert [version.number for version in history.versions()] == [0, 1, 2, 3]
    latest_df = history.read().select(*CRM_CUSTOMERS.columns)
    assert_rows(row_differences(history.as_of(3), latest_df), [])


def get_customer_names(df, customer_id):
    return sorted(
        row.name for row in df.filter(col("customer_id") == customer_id).collect()
    )


def test_late_rows_for_merged_batch_create_new_version(history, feed):
    history.merge_batches(feed.filter("customer_id <=> 2"))
    for _ in range(2):
        history.merge_batches(feed.filter("batch_no = 1"))
    assert len(history.versions()) == 3
    assert [get_customer_names(history.read(version), 1) for version in (1, 2)] == [
        ["old", "older"],
        ["new"],
    ]


def test_as_of_is_independent_of_batch_arrival_order(history, feed):
    history.merge_batches(feed.filter("batch_no = 3"))
    history.merge(feed.filter("batch_no = 1"), "micro-batch-0")
    assert [get_customer_names(history.as_of(batch_no), 4) for batch_no in (2, 3)] == [
        [],
        ["joined"],
    ]
    assert [get_customer_names(history.as_of(batch_no), 1) for batch_no in (0, 2)] == [
        ["old", "older"],
        ["new"],
    ]


def test_merge_stores_only_deltas_until_snapshot_interval(history, feed):
    def count_stored_rows():
        return sum(
            pq.read_metadata(f).num_rows
            for f in Path(history.lake.base).rglob("*.parquet")
        )

    history = replace(history, snapshot_every=2)
    history.merge(feed.filter("customer_id = 4"), "one-row")
    assert count_stored_rows() == 6 + 1
    history.merge(feed.filter("name = 'stale'"), "another")
    assert count_stored_rows() == 6 + 2 + 6
    assert [get_customer_names(history.read(version), 1) for version in (1, 2)] == [
        ["old", "older"],
        ["stale"],
    ]
