"""Tests for reading and writing CSV files. All edge-case strings are synthetic."""

from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tallymark.operators.reports import union_by_name
from tallymark.sources.csv_files import (
    read_csv,
    read_raw_csv,
    read_csv_infer_schema,
    write_csv,
)
from tests.support import assert_rows, create_dataframe, write_text

COLUMN_TYPES = {"id": "bigint", "note": "string"}


@pytest.mark.parametrize("header", [True, False])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, header):
    texts = [
        None,
        *("".join(c) for n in range(4) for c in product('a ",\n\r\\\t#\0₹', repeat=n)),
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)] + [(None, None, None)]
    df = create_dataframe(spark, rows, "first string, number int, last string")
    assert_rows(write_csv(df, str(tmp_path / "out"), header), rows)


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", '\ufeffnote,a.b,id\r\n" x, ""y""",007,1\r\n"",,2\r\n'
    )
    df = read_csv(spark, path, COLUMN_TYPES)
    assert df.dtypes == [("note", "string"), ("a.b", "string"), ("id", "bigint")]
    assert_rows(df, [(' x, "y"', "007", 1), (None, None, 2)])


def test_single_line_mode_splits_file_into_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    path = write_text(tmp_path / "a.csv", "id,note\n" + "1,a\n" * 1000)
    df = read_csv(spark, path, COLUMN_TYPES, multiline=False)
    assert df.rdd.getNumPartitions() > 1
    assert_rows(df, [(1, "a")] * 1000)


def test_large_file_is_split_when_read_with_multiline_file(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    write_text(
        tmp_path / "large [1].csv", "id,note\r\n" + '1,"a,""b"""\r\n2,5" disk\r\n' * 500
    )
    write_text(tmp_path / "with 100% breaks.csv", "id,note\n" + '3,"a\nb"\n' * 500)
    df = read_csv(spark, str(tmp_path), COLUMN_TYPES)
    assert df.rdd.getNumPartitions() > 10
    assert_rows(df, [(1, 'a,"b"'), (2, '5" disk'), (3, "a\nb")] * 500)


def test_quoted_newlines_are_preserved_for_any_line_ending(spark, tmp_path):
    notes = ["a\r\nb", "a\nb", "a\rb", "a\n\n\r"]
    for i, line_ending in enumerate(["\n", "\r\n", "\r"]):
        records = ["id,note", *(f'{i},"{note}"' for note in notes), ""]
        write_text(tmp_path / f"{i}.csv", line_ending.join(records))
    assert_rows(
        read_csv(spark, str(tmp_path), COLUMN_TYPES), list(product(range(3), notes))
    )


@pytest.mark.parametrize("note", ["plain", "two\r\nlines"])
def test_raw_read_keeps_malformed_records_and_handles_reordered_headers(
    spark, tmp_path, note
):
    write_text(tmp_path / "a.csv", f'id,note\r\nN/A,"{note}"\r\n2\r\n3,x,y\r\n')
    write_text(tmp_path / "b.csv", "note,id\nz,4\n")
    raw_df = union_by_name(read_raw_csv(spark, str(tmp_path), list(COLUMN_TYPES)))
    assert_rows(
        [(*row[:2], row[2] and row[2].strip()) for row in raw_df.collect()],
        [("N/A", note, None), ("2", None, "2"), ("3", "x", "3,x,y"), ("4", "z", None)],
    )


@pytest.mark.parametrize(
    "other", ["note,id\n2,3\n", "id,note\nx,b\n"], ids=["header", "value"]
)
def test_read_fails_on_header_or_type_mismatch(spark, tmp_path, other):
    write_text(tmp_path / "a.csv", "id,note\n1,4\n")
    write_text(tmp_path / "b.csv", other)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), COLUMN_TYPES).collect()


def test_empty_file_has_declared_schema(spark, tmp_path):
    df = read_csv(spark, write_text(tmp_path / "a.csv", ""), COLUMN_TYPES)
    assert (dict(df.dtypes), df.count()) == (COLUMN_TYPES, 0)


def test_infers_schema(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", 'n,x,day,text\n1,1.5,2024-02-29,"a\nb"\n,2,,c\n'
    )
    df = read_csv_infer_schema(spark, path)
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "date", "string"]
    assert_rows(df, [(1, 1.5, date(2024, 2, 29), "a\nb"), (None, 2.0, None, "c")])
