"""Read and write RFC 4180 CSV, the dialect that spreadsheets and databases export.

Spark's defaults escape quotes with a backslash and trim values on write. With the options here,
commas, quotes, backslashes, surrounding whitespace and line breaks all survive a round trip.

Spark can split a file across tasks only if it has no multiline values, and preserves embedded line
breaks exactly only if given the file's line separator. A quick pre-scan detects both for each
file, so the parsed rows never depend on the read mode.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    instr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    rtrim,
    when,
    xxhash64,
)

from tallymark.functions.columns import column
from tallymark.operators.reports import union_by_name
from tallymark.sources.filesystem import uri_to_path, replacing
from tallymark.sources.tables import BYTES_PER_BATCH, to_ddl

# Holds the raw text of a record that has more or fewer fields than its header.
CORRUPT_RECORD_COLUMN = "_damaged_text"

Paths = str | Sequence[str]

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LINE_ENDS = ("\n", "\r\n", "\r")

# Matches a line that ends inside a quoted field. Only a leading quote opens a quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A﻿?(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Read CSV columns by header name, in any order; those not in ``column_types`` are strings.

    Empty strings are read as null. A mismatched header or a record that doesn't match the types
    fails the read, whereas Spark's default would silently shift or null the values. If no value
    contains a line break, pass ``multiline=False`` to skip the pre-scan.
    """
    groups = _build_grouped_readers(spark, path, multiline, mode="FAILFAST")
    reader, files = groups[0]
    header = reader.csv(files).columns or column_types
    schema = to_ddl({name: column_types.get(name.lower(), "string") for name in header})
    return union_by_name(reader.schema(schema).csv(files) for reader, files in groups)


def read_csv_infer_schema(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with schema inference, which costs an extra pass over the data."""
    groups = _build_grouped_readers(
        spark, path, multiline, mode="FAILFAST", inferSchema=True
    )
    if len(groups) > 1:
        schema = _build_reader(spark, multiLine=True, inferSchema=True).csv(path).schema
        groups = [(reader.schema(schema), files) for reader, files in groups]
    return union_by_name(reader.csv(files) for reader, files in groups)


def read_raw_csv(
    spark: SparkSession,
    paths: Paths,
    default_columns: Sequence[str],
    multiline: bool = True,
) -> list[DataFrame]:
    """Read all fields as strings, with one DataFrame per group of files sharing a layout.

    Malformed records never fail the read. A record with too few or too many fields keeps those
    that map to a column, and its raw text goes in :data:`CORRUPT_RECORD_COLUMN`. Files without a
    header use ``default_columns``.
    """
    dfs = []
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    # Files grouped by header need no header validation, so blank or duplicate names are accepted.
    for reader, files in _build_grouped_readers(
        spark, paths, multiline, enforceSchema=multiline, **options
    ):
        header = reader.csv(files).columns or default_columns
        dfs.append(
            reader.csv(
                files, to_ddl(dict.fromkeys([*header, CORRUPT_RECORD_COLUMN], "string"))
            )
        )
    return dfs


def stream_new_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream with the ``uri`` of each new file in a directory."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(path, "binaryFile", schema).select(
        col("_metadata.file_path").alias("uri")
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Overwrite ``path`` with one CSV file per task and return a DataFrame that reads them back.

    If the write fails, the existing files are left unchanged.
    """
    options = {**_DIALECT, "header": header, "lineSep": "\n"}
    newline_checks = (
        column(name).contains("\n") for name, dtype in df.dtypes if dtype == "string"
    )
    header_has_newline = lit(header and "\n" in "".join(df.columns))
    observation = Observation()
    multiline_count = count_if(
        greatest(lit(False), header_has_newline, *newline_checks)
    )
    with replacing(df.sparkSession, path) as staging_path:
        df.observe(observation, multiline_count.alias("broken")).write.options(
            **options
        ).csv(staging_path)
    # Nulls are written as empty fields and empty strings as "". Setting a null marker that never
    # occurs in the data stops the reader from confusing the two.
    options |= {"multiLine": observation.get["broken"] > 0, "nullValue": uuid4().hex}
    return df.sparkSession.read.options(**options).csv(path, df.schema)


def _build_reader(spark: SparkSession, **options: object) -> DataFrameReader:
    return spark.read.options(
        **{**_DIALECT, "header": True, "enforceSchema": False, **options}
    )


def _build_grouped_readers(
    spark: SparkSession, paths: Paths, multiline: bool, **options: object
) -> list[tuple[DataFrameReader, Paths]]:
    """Group files by header and multiline options; return a (reader, paths) pair per group."""
    groups = defaultdict(list)
    for uri, header_hash, line_end, is_multiline in sorted(
        _detect_layouts(spark, paths) if multiline else ()
    ):
        groups[header_hash, _LINE_ENDS[line_end] if is_multiline else None].append(
            uri_to_path(uri)
        )
    readers = []
    for (_, line_end), files in groups.items():
        multiline_options = {"multiLine": True, "lineSep": line_end} if line_end else {}
        reader = _build_reader(spark, **options, **multiline_options)
        readers.append((reader, files if len(groups) > 1 else paths))
    return readers or [(_build_reader(spark, **options), paths)]


def _detect_layouts(spark: SparkSession, paths: Paths) -> list[tuple]:
    """Return each file's URI, header hash, ``_LINE_ENDS`` index and multiline flag."""
    line = col("value")
    trimmed_line = rtrim(line, lit("\r"))
    cr_position = instr(line, "\r")
    has_inner_cr = line.contains("\r") & (cr_position < length(line))
    # Generated IDs follow line order within a file's first split.
    line_id = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    lines_df = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        when(~line.isin("", "\r"), line_id).alias("place"),
        xxhash64(when(line.endswith("\r"), trimmed_line).otherwise(line)).alias("hash"),
        when(has_inner_cr, 2)
        .otherwise(line.endswith("\r").cast("int"))
        .alias("line_end"),
        (has_inner_cr | line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "breaks"
        ),
    )
    header_aggs = (min_by(name, "place") for name in ("hash", "line_end"))
    return (
        lines_df.groupBy("uri").agg(*header_aggs, bool_or("breaks")).dropna().collect()
    )
