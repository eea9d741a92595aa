"""Bronze layer: each system's raw export, stored unmodified for auditing."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from tallymark.functions.columns import explode_records, column
from tallymark.functions.parsing import INTEGER_PATTERN
from tallymark.operators.reports import union_by_name
from tallymark.plans.quality.systems import SYSTEMS, System
from tallymark.session import run_in_parallel
from tallymark.sources.csv_files import CORRUPT_RECORD_COLUMN, Paths, read_raw_csv
from tallymark.sources.lake import Lake
from tallymark.sources.tables import to_ddl

LINEAGE_TYPES = {"_ingested_at": "timestamp", "_source_file": "string"}


def bronze_schema(system: System) -> str:
    """Return a system's bronze schema as DDL: declared columns as strings, plus lineage."""
    return to_ddl(dict.fromkeys(system.export.columns, "string") | LINEAGE_TYPES)


def with_lineage(files: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file to rows from a batch or streaming file source."""
    return files.withColumns(
        {
            "_ingested_at": current_timestamp(),
            "_source_file": col("_metadata.file_path"),
        }
    )


def has_lineage() -> Column:
    """Return whether a row has both an ingestion timestamp and a source file."""
    return col("_ingested_at").isNotNull() & col("_source_file").isNotNull()


def land(
    lake: Lake,
    system: System,
    paths: Paths,
    table: str,
    damage_table: str,
    multiline: bool = True,
) -> dict[str, object]:
    """Overwrite a table with all records from the CSV files, as strings, and return load metrics.

    Corrupt records, whose field count differs from the header, are kept and also written to
    ``damage_table`` with their raw text. Only files with corrupt records are re-read for this.
    """
    scans = read_raw_csv(lake.spark, paths, system.export.columns, multiline)
    records = union_by_name(map(with_lineage, scans))
    is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
    observation = Observation()
    observed_df = records.observe(
        observation,
        count("*").alias("rows"),
        count_if(has_lineage()).alias("traced"),
        collect_set(when(is_corrupt, col("_source_file"))).alias("damaged_files"),
    )

    def write_corrupt_records() -> None:
        corrupt_files = list(observation.get["damaged_files"])
        if corrupt_files or lake.has(damage_table):
            in_corrupt_file = col("_source_file").isin(corrupt_files)
            lake.replace(damage_table, records.filter(in_corrupt_file & is_corrupt))

    columns = [
        *records.drop(CORRUPT_RECORD_COLUMN, *LINEAGE_TYPES).columns,
        *LINEAGE_TYPES,
    ]
    lake.replace(
        table, observed_df.select(*map(column, columns)), check=write_corrupt_records
    )
    return {
        "row_count": observation.get["rows"],
        "column_names": ",".join(columns),
        "rows_with_lineage": observation.get["traced"],
    }


def ingest(
    lake: Lake,
    paths: Mapping[str, str] | None = None,
    systems: Sequence[System] = SYSTEMS,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite ``bronze/<system>`` and ``damaged/<system>`` from CSV and return bronze metrics.

    Each system's files are read from ``raw/<system>`` in the lake unless overridden in ``paths``.
    """

    def ingest_system(system: System) -> dict[str, object]:
        name = system.name
        path = (paths or {}).get(name, lake.path(f"raw/{name}"))
        metrics = land(
            lake, system, path, f"bronze/{name}", f"damaged/{name}", multiline
        )
        return {"dataset": name, **metrics}

    report = lake.spark.range(0, 1, 1, 1).select(
        explode_records(run_in_parallel(lake.spark, ingest_system, systems))
    )
    return report.withColumns(
        {n: col(n).cast("bigint") for n in ("row_count", "rows_with_lineage")}
    )


def audit_table(lake: Lake, system: System, table: str, damage_table: str) -> DataFrame:
    """Return a single-row audit of a bronze table with its row count and data quality counts."""
    fields = system.export.columns
    schema = bronze_schema(system)
    empty_df = lake.spark.createDataFrame([], schema).limit(0)
    bronze_df, corrupt_df = (
        lake.read(name, schema) if lake.has(name) else empty_df
        for name in (table, damage_table)
    )
    invalid_id_checks = (
        ~column(name).rlike(rf"\A{INTEGER_PATTERN}\z")
        for name in fields
        if name.endswith("_id")
    )
    newline_checks = (column(name).contains("\n") for name in fields)
    return bronze_df.agg(
        count("*").alias("row_count"),
        count_if(has_lineage()).alias("rows_with_lineage"),
        count_if(reduce(or_, invalid_id_checks, lit(False))).alias("junk_id_rows"),
        count_if(reduce(or_, newline_checks)).alias("multi_line_rows"),
    ).withColumn("damaged_records", corrupt_df.agg(count("*")).scalar())
