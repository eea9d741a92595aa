"""Tests that streaming results match batch results across micro-batch boundaries and failures."""

import os
import re
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from tallymark.plain_sql import load_statement
from tallymark.plans.customers.history import CustomerHistory
from tallymark.plans.quality.bronze import audit_table
from tallymark.plans.quality.systems import ANALYTICS, BILLING
from tallymark.sources.partitioned_log import PartitionedLog
from tallymark.sources.tables import BILLING_TRANSACTIONS, CRM_CUSTOMERS, CRM_UPDATES
from tallymark.sources.versions import VersionedTable
from tallymark.streaming import layers, watches
from tests.raw_files import RAW_CSV_EXPORTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_dataframe,
    get_physical_plan,
    write_text,
)


@pytest.fixture
def feed(spark, odd_tables, tmp_path, monkeypatch):
    """Return a helper that streams an edge-case table in three parts, restarting for each.

    Unless last_write is None, the query fails right after its last write for the second part,
    forcing Spark to replay a micro-batch whose output has already been written.
    """

    def run(table, start_query, last_write=(VersionedTable, "add")):
        rows = table.read(spark, odd_tables).collect()
        input_dir = str(tmp_path / "inbox")
        for part in range(3):
            create_dataframe(spark, rows[part::3], table.schema).write.parquet(
                table.path(input_dir), "append"
            )
            if part == 1 and last_write:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(*last_write, fail_after_write(getattr(*last_write)))
                    start_query(table.stream(spark, input_dir)).awaitTermination()
            start_query(table.stream(spark, input_dir)).awaitTermination()

    return run


def fail_after_write(write):
    def write_and_fail(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    return write_and_fail


def test_each_file_is_ingested_once(lake, tmp_path):
    file_ids = count()
    for num_new_files in (2, 0, 1):
        for _ in range(num_new_files):
            write_text(
                tmp_path / f"inbox/{next(file_ids)}.csv", RAW_CSV_EXPORTS["billing"]
            )
        layers.ingest_files(lake, BILLING, str(tmp_path / "inbox")).awaitTermination()
    df = lake.read(layers.bronze_table(BILLING))
    counts_df = df.groupBy(substring_index("_source_file", "/", -1)).agg(
        F.count("_ingested_at")
    )
    assert_rows(counts_df, [("0.csv", 6), ("1.csv", 6), ("2.csv", 6)])
    assert df.filter("amount = '$1'").count() == 3


def test_ingestion_tolerates_corrupt_records_and_replay_is_idempotent(
    lake, tmp_path, monkeypatch
):
    # These records are intentionally malformed.
    write_text(
        tmp_path / "inbox/0.csv", RAW_CSV_EXPORTS["billing"] + "N/A,1,5,,,\n14,1,5\n"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "land", fail_after_write(layers.land))
        layers.ingest_files(lake, BILLING, str(tmp_path / "inbox")).awaitTermination()
    write_text(tmp_path / "inbox/1.csv", 'status,transaction_id\r\n"on\r\nhold",15\r\n')
    layers.ingest_files(lake, BILLING, str(tmp_path / "inbox")).awaitTermination()

    tables = layers.bronze_table(BILLING), layers.corrupt_records_table(BILLING)
    assert_rows(audit_table(lake, BILLING, *tables), [(9, 9, 1, 1, 1)])
    corrupt_row = lake.read(tables[1]).first()
    assert (corrupt_row._damaged_text, corrupt_row._source_file[-6:]) == (
        "14,1,5",
        "/0.csv",
    )


def test_micro_batch_reads_only_affected_date_partitions(
    spark, lake, tmp_path, monkeypatch
):
    for day in range(1, 21):
        dates = [date(2024, 1, day), date(2024, 1, max(day - 2, 1))]
        rows = [
            (txn_date.day, 7, "1", str(txn_date), "completed", dates[0])
            for txn_date in dates
        ]
        table = create_dataframe(spark, rows, BILLING_TRANSACTIONS.schema).toArrow()
        pq.write_table(table, tmp_path / f"{day}.parquet")
        os.utime(tmp_path / f"{day}.parquet", (day, day))
    file_counts = []

    def read_spy(log, *args, read=PartitionedLog.read):
        history_df = read(log, *args)
        file_counts.append(0 if history_df is None else len(history_df.inputFiles()))
        return history_df

    monkeypatch.setattr(PartitionedLog, "read", read_spy)
    reader = spark.readStream.schema(BILLING_TRANSACTIONS.schema).option(
        "maxFilesPerTrigger", 1
    )
    bronze_df = reader.parquet(f"{tmp_path}/*.parquet")
    monitor = watches.ReconciliationMonitor(lake)
    analytics_df = ANALYTICS.clean(create_dataframe(spark, [], ANALYTICS.export.schema))
    silver_df = BILLING.clean(bronze_df)
    for query in (
        layers.drop_redeliveries(lake, bronze_df),
        monitor.start(silver_df, analytics_df),
    ):
        query.awaitTermination()
    assert len(file_counts) >= 2 * 19 and max(file_counts) == 1
    assert lake.read(layers.DISTINCT_BILLING_TABLE).count() == 20
    assert_rows(monitor.current().select("billing_total_customers"), [(1,)] * 20)


def test_silver_rows_are_written_exactly_once(lake, feed, odd_tables):
    feed(
        BILLING_TRANSACTIONS,
        lambda df: layers.stream_to_silver(lake, BILLING, df),
        None,
    )
    silver_df = lake.read(layers.silver_table(BILLING))
    assert_matches_sql(silver_df, load_statement("clean_billing"), odd_tables)


def test_redelivered_records_are_deduplicated(lake, feed, odd_tables):
    feed(
        BILLING_TRANSACTIONS,
        partial(layers.drop_redeliveries, lake),
        (PartitionedLog, "append"),
    )
    deduped_df = lake.read(layers.DISTINCT_BILLING_TABLE).select(*BILLING.expected)
    assert_matches_sql(
        deduped_df, load_statement("stream_deduplicate_billing"), odd_tables
    )


def test_redelivered_records_are_deduplicated_without_broadcast(
    lake, feed, odd_tables, no_broadcast
):
    feed(
        BILLING_TRANSACTIONS,
        partial(layers.drop_redeliveries, lake),
        (PartitionedLog, "append"),
    )
    deduped_df = lake.read(layers.DISTINCT_BILLING_TABLE).select(*BILLING.expected)
    assert_matches_sql(
        deduped_df, load_statement("stream_deduplicate_billing"), odd_tables
    )


def test_large_batch_scales_beyond_configured_shuffle_partitions(
    spark, lake, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 1)
    input_dir = str(tmp_path / "inbox")
    # Synthetic data: each record appears twice, and the long status pads the batch to 100 MB.
    batch_df = spark.range(20_000).selectExpr(
        "id % 10000 AS transaction_id",
        "bigint(NULL) AS customer_id",
        "'1' AS amount",
        "'2024-01-01' AS transaction_date",
        "repeat('x', 5000) AS status",
        "DATE '2024-01-02' AS received_on",
    )
    batch_df.write.parquet(BILLING_TRANSACTIONS.path(input_dir))
    layers.drop_redeliveries(
        lake, BILLING_TRANSACTIONS.stream(spark, input_dir)
    ).awaitTermination()

    files = Path(lake.path(layers.DISTINCT_BILLING_TABLE)).rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 5_000
    deduped_df = lake.read(layers.DISTINCT_BILLING_TABLE).select("transaction_id")
    assert_rows(deduped_df, [(txn_id,) for txn_id in range(10_000)])


def test_deduplication_and_write_share_one_shuffle(spark, lake, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, *_, **__: plans.append(get_physical_plan(writer._df)),
    )
    df = spark.range(100).selectExpr(
        "id % 10 AS id", "string(id % 2) AS part", "'a' AS batch"
    )
    PartitionedLog(lake, "log").append(df, distinct=True)
    operators = re.findall(r"\(\d+\) (Exchange|HashAggregate)", *plans)
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]


def test_reconciliation_matches_batch_result(spark, lake, feed, odd_tables):
    monitor = watches.ReconciliationMonitor(lake)
    analytics_df = ANALYTICS.read_clean(spark, odd_tables)
    feed(
        BILLING_TRANSACTIONS, lambda df: monitor.start(BILLING.clean(df), analytics_df)
    )
    assert_matches_sql(
        monitor.current(), load_statement("daily_reconciliation"), odd_tables
    )


def test_orphan_records_are_stored_and_counted(
    spark, lake, feed, odd_tables, no_broadcast
):
    monitor = watches.OrphanMonitor(lake)
    crm_df = CRM_CUSTOMERS.read(spark, odd_tables)
    feed(BILLING_TRANSACTIONS, lambda df: monitor.start(BILLING.clean(df), crm_df))
    assert_matches_sql(
        monitor.current(), load_statement("stream_orphan_watch"), odd_tables
    )
    orphans_df = lake.read(watches.ORPHAN_ROWS_TABLE).drop("batch")
    assert_matches_sql(orphans_df, load_statement("orphan_records"), odd_tables)


def test_volume_alerts_match_batch_result(lake, feed, odd_tables):
    monitor = watches.VolumeMonitor(lake)
    feed(BILLING_TRANSACTIONS, lambda df: monitor.start(BILLING.clean(df)))
    assert_matches_sql(
        monitor.current(), load_statement("stream_volume_alerts"), odd_tables
    )


def test_cdc_upsert_handles_out_of_order_changes(spark, lake, feed, odd_tables):
    history = CustomerHistory(lake)
    history.start_from(CRM_CUSTOMERS.read(spark, odd_tables))
    feed(CRM_UPDATES, lambda df: watches.start_cdc_stream(history, df))
    last_change = col("change_id").alias("last_change_id")
    merged_df = history.read().select(*CRM_CUSTOMERS.columns, last_change)
    assert_matches_sql(merged_df, load_statement("stream_merge_upsert"), odd_tables)
    null_id_df = CRM_UPDATES.read(spark, odd_tables).filter("customer_id IS NULL")
    assert lake.read("crm/rejected_changes").count() == null_id_df.count()


def test_late_arriving_row_clears_alert(spark, lake, tmp_path):
    monitor = watches.VolumeMonitor(lake)
    input_dir = str(tmp_path / "inbox")
    days_df = spark.range(33).selectExpr(
        "id", "DATE '2024-01-01' + int(id) AS transaction_date"
    )

    def ingest_and_get_alerts(predicate):
        days_df.filter(predicate).write.parquet(input_dir, "append")
        monitor.start(
            spark.readStream.schema(days_df.schema).parquet(input_dir)
        ).awaitTermination()
        return [
            (str(alert.date), alert.direction) for alert in monitor.current().collect()
        ]

    assert ingest_and_get_alerts("id != 31") == [("2024-02-01", "drop")]
    assert ingest_and_get_alerts("id = 31") == []
