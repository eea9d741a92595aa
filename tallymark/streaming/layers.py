"""Streaming ingestion into the bronze and silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallymark.functions.arithmetic import exact_sum
from tallymark.functions.parsing import parse_date
from tallymark.operators.duplicates import deduplicate_hot_rows, find_new_rows
from tallymark.plans.quality.bronze import land, bronze_schema
from tallymark.plans.quality.systems import BILLING, System
from tallymark.sources.csv_files import stream_new_files
from tallymark.sources.filesystem import uri_to_path
from tallymark.sources.lake import Lake, batch_table_name
from tallymark.sources.partitioned_log import PartitionedLog, date_partition
from tallymark.sources.scratch import materialize, release
from tallymark.streaming.runner import batch_label, start_stream

DISTINCT_BILLING_TABLE = "live/distinct/billing"

# Number of hash partitions for records that have no valid date to partition by.
_UNDATED_PARTITIONS = 64


def bronze_table(system: System) -> str:
    return f"live/bronze/{system.name}"


def silver_table(system: System) -> str:
    return f"live/silver/{system.name}"


def corrupt_records_table(system: System) -> str:
    return f"live/damaged/{system.name}"


def ingest_files(
    lake: Lake,
    system: System,
    landing_dir: str,
    every: str | None = None,
    multiline: bool = True,
) -> StreamingQuery:
    """Append each new CSV file in ``landing_dir`` to bronze exactly once, with lineage metadata.

    The stream supplies only file paths. Each micro-batch loads them as the batch job does: each
    file uses its own header, large files are split, and corrupt records are logged separately.
    """

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        tables = (bronze_table(system), corrupt_records_table(system))
        batch_table, corrupt_table = (
            batch_table_name(table, batch_label(batch_id)) for table in tables
        )
        paths = [uri_to_path(uri) for (uri,) in files_df.collect()]
        if paths and not lake.has(batch_table):
            land(lake, system, paths, batch_table, corrupt_table, multiline)

    writer = stream_new_files(lake.spark, landing_dir).writeStream.foreachBatch(
        ingest_batch
    )
    return start_stream(writer, lake, bronze_table(system), every)


def read_bronze_stream(lake: Lake, system: System) -> DataFrame:
    """Stream existing and new rows written by :func:`ingest_files`, with values as raw strings."""
    return lake.stream_batches(bronze_table(system), bronze_schema(system))


def stream_to_silver(
    lake: Lake, system: System, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean a bronze stream and append it to the silver table."""
    writer = system.clean(bronze).writeStream.format(lake.table_format)
    table = silver_table(system)
    return start_stream(writer.option("path", lake.path(table)), lake, table, every)


def drop_redeliveries(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw billing records across micro-batches, appending only first occurrences.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would have to keep the whole
    table in the state store. Each micro-batch is checked against the target table instead.
    A duplicate has the same date as the original, so only the batch's own partitions are read.
    """
    log = PartitionedLog(lake, DISTINCT_BILLING_TABLE)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        new_df = incoming_df = deduplicate_hot_rows(batch_df)
        if lake.has(DISTINCT_BILLING_TABLE):
            new_df = incoming_df = materialize(incoming_df)
            partitions = (
                part
                for (part,) in incoming_df.select(partition_key).distinct().collect()
            )
            existing_df = log.read(
                partitions, lambda stored_label: stored_label != label, batch_df.schema
            )
            if existing_df is not None:
                new_df = materialize(find_new_rows(incoming_df, existing_df))
        log.append(
            new_df.withColumns({"part": partition_key, "batch": lit(label)}),
            distinct=True,
        )
        release(incoming_df, new_df)

    undated_key = concat(
        lit("undated"), pmod(xxhash64(*BILLING.expected), _UNDATED_PARTITIONS)
    )
    partition_key = coalesce(
        date_partition(parse_date("transaction_date")), undated_key
    )
    billing_df = bronze.select(*BILLING.expected)
    return start_stream(
        billing_df.writeStream.foreachBatch(append_new_records),
        lake,
        DISTINCT_BILLING_TABLE,
        every,
    )


def summarize_daily_deliveries(silver_billing_df: DataFrame) -> DataFrame:
    """Return row and null counts, total amount and oldest transaction date per delivery date."""
    row_count = count("*")
    return silver_billing_df.groupBy("received_on").agg(
        row_count.alias("row_count"),
        (row_count - count("amount")).alias("missing_amount_rows"),
        (row_count - count("transaction_date")).alias("undated_rows"),
        F.round(exact_sum("amount"), 2).alias("total_amount"),
        F.min("transaction_date").alias("oldest_transaction_date"),
    )
