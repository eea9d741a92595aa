"""Profile and load landing files, given as rows of ``file_name``, ``dataset`` and ``content``.

Representing each file as a row lets one job process millions of files, each with its own header.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    every,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    size,
    substring_index,
    when,
)

from tallymark.functions.csv_text import parse_fields, parse_header, split_lines
from tallymark.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_bigint,
    parse_date,
)
from tallymark.operators.reports import union_by_name
from tallymark.plans.quality.systems import BILLING, SYSTEMS, METADATA_PREFIX, System
from tallymark.sources.lake import Lake

LANDING_BILLING_TABLE = "landing/billing"

_BILLING_RULES = {
    "transaction_id": parse_bigint,
    "customer_id": parse_bigint,
    **BILLING.rules,
}
_LINES_PER_BLOCK = 1000


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each file in ``<landing_dir>/<dataset>/`` as one row, including empty files."""
    text_df = spark.read.text(f"{landing_dir}/*/*", wholetext=True)
    uri = col("_metadata.file_path").alias("uri")
    # Scans skip zero-byte files, so find them by subtracting the scanned files from the listing.
    listed = spark.createDataFrame(
        pa.table({"uri": pa.array(text_df.inputFiles(), pa.string())})
    )
    scanned = spark.read.load(f"{landing_dir}/*/*", "binaryFile").select(uri)
    name = substring_index("uri", "/", -2).alias("file_name")
    empty = (
        listed.select(name)
        .subtract(scanned.select(name))
        .withColumn("content", lit(""))
    )
    files = (
        text_df.select(uri, "value")
        .select(name, col("value").alias("content"))
        .union(empty)
    )
    return files.select(
        "file_name", substring_index("file_name", "/", 1).alias("dataset"), "content"
    )


def header_drift(files: DataFrame, systems: Sequence[System] = SYSTEMS) -> DataFrame:
    """Report missing and extra columns per file. Unknown datasets have no expected columns."""
    expected = coalesce(
        *(when(col("dataset") == s.name, lit(list(s.expected))) for s in systems),
        array(),
    )
    header = col("header")
    missing = array_except(expected, header)
    extra = F.filter(
        header,
        lambda name: ~name.startswith(METADATA_PREFIX)
        & ~array_contains(expected, name),
    )
    return files.withColumn("header", parse_header(col("content"))).select(
        "file_name",
        "dataset",
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        (size(missing) + size(extra) > 0).alias("drift_detected"),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``fields``, which is null for headers and malformed lines.

    Lines are first repartitioned in blocks so that a large file is parsed by multiple tasks.
    """
    content, index = col("content"), col("index")
    lines = (
        files.withColumn("header", parse_header(content))
        .select(
            "file_name",
            "header",
            posexplode(split_lines(content)).alias("index", "line"),
        )
        .filter(col("line") != "")
        .repartition("file_name", floor(index / _LINES_PER_BLOCK))
        .withColumn("fields", parse_fields(col("line")))
    )
    record = when((index > 0) & (size("fields") == size("header")), col("fields"))
    return lines.withColumns({"line_no": index + 1, "fields": record}).drop("index")


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    value, value_type = col("value"), col("kind")
    value_type_expr = (
        when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), "integer")
        .when(value.rlike(rf"\A{DECIMAL_PATTERN}\z"), "double")
        .when(
            value.rlike(r"\A\d{4}-\d\d-\d\d\z") & parse_date(value).isNotNull(), "date"
        )
        .when(value != "", "string")
    )
    narrowest_type = (
        when(every(value_type == "integer"), "integer")
        .when(every(value_type.isin("integer", "double")), "double")
        .when(every(value_type == "date"), "date")
        .otherwise("string")
    )
    return (
        parse_lines(files)
        .select(
            "file_name", "fields", posexplode("header").alias("index", "column_name")
        )
        .withColumn("value", get("fields", "index"))
        .withColumn("kind", value_type_expr)
        .groupBy("file_name", (col("index") + 1).alias("position"), "column_name")
        .agg(
            count(value_type).alias("value_count"),
            narrowest_type.alias("inferred_type"),
        )
    )


def validate_billing_lines(files: DataFrame) -> DataFrame:
    """Validate each line of the billing files and record the result in ``outcome``.

    Lines marked ``loaded`` have typed values, while rejected lines keep their raw text instead.
    For ``bad_value`` lines, ``bad_column`` names the first column that failed to parse.
    """
    records = parse_lines(files.filter(col("dataset") == BILLING.name)).filter(
        "line_no > 1"
    )
    raw_df = records.withColumns(
        {f"{name}_text": _get_field(name) for name in BILLING.expected}
    )
    typed_df = raw_df.withColumns(
        {
            name: _BILLING_RULES.get(name, col)(f"{name}_text")
            for name in BILLING.expected
        }
    )
    bad_column = coalesce(
        *(
            when(col(f"{n}_text").isNotNull() & col(n).isNull(), n)
            for n in _BILLING_RULES
        )
    )
    outcome = (
        when(col("fields").isNull(), "malformed")
        .when(bad_column.isNotNull(), "bad_value")
        .otherwise("loaded")
    )
    is_loaded = col("outcome") == "loaded"
    return typed_df.withColumns({"outcome": outcome, "bad_column": bad_column}).select(
        "file_name",
        "line_no",
        "outcome",
        *(when(is_loaded, col(name)).alias(name) for name in BILLING.expected),
        "bad_column",
        when(~is_loaded, col("line")).alias("line"),
    )


def load_billing(lake: Lake, files: DataFrame) -> DataFrame:
    """Overwrite the loaded and rejected tables and return each line's outcome."""
    lines = validate_billing_lines(files)
    is_loaded = col("outcome") == "loaded"
    tables = lake.replace_pair(
        LANDING_BILLING_TABLE, lines, is_loaded, ("loaded", "rejected")
    )
    return union_by_name(tables).drop("bad_column", "line")


def run_ingestion(lake: Lake, files: DataFrame) -> DataFrame:
    """Write each file's header drift and inferred column types, then run :func:`load_billing`."""
    files = lake.replace("landing/files", files)
    lake.replace_all(
        {
            "landing/header_drift": header_drift(files),
            "landing/column_types": infer_types(files),
        }
    )
    return load_billing(lake, files)


def _get_field(name: str) -> Column:
    """Return the value of the first column with this name, or null if it is missing or empty."""
    index = array_position("header", name).cast("int") - 1
    return nullif(get("fields", index), lit(""))
