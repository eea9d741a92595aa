"""Tests for landing file ingestion. All malformed lines are synthetic."""

import csv
import re
from datetime import date
from itertools import product

from pyspark.sql.functions import col

from tallymark.functions.csv_text import parse_fields
from tallymark.plans.landing import deliveries
from tests.support import (
    assert_rows,
    create_dataframe,
    largest_partition_share,
    write_text,
)


def test_parse_fields_matches_csv_module_on_well_formed_lines(spark):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    lines = ["".join(chars) for n in range(1, 8) for chars in product('a,"', repeat=n)]
    expected = {
        line: (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        )
        for line in lines
    }
    df = create_dataframe(spark, [(line,) for line in lines], "line string")
    assert dict(df.select("line", parse_fields(col("line"))).collect()) == expected


def test_long_lines_are_parsed_without_truncation(spark):
    line = '"' + 'a""' * 50_000 + '"' + ",b" * 20_000
    fields = (
        create_dataframe(spark, [(line,)], "line string")
        .select(parse_fields(col("line")))
        .first()[0]
    )
    assert fields == ['a"' * 50_000] + ["b"] * 20_000


def test_large_file_is_parsed_across_partitions(spark):
    content = "amount\n" + "1.5\n" * 60_000
    files_df = create_dataframe(
        spark, [("a.csv", content)], "file_name string, content string"
    )
    assert largest_partition_share(deliveries.parse_lines(files_df)) < 1 / 3
    assert_rows(
        deliveries.infer_types(files_df), [("a.csv", 1, "amount", 60_000, "double")]
    )


def test_ingestion_profiles_and_loads_landing_directory(spark, lake, tmp_path):
    lines = [
        "\ufeffamount,transaction_date,note,_no",
        '"1.5",2024-1-2,x,1',
        "",
        "N/A,,,2",
        '1,"x',
    ]
    write_text(tmp_path / "inbox/billing/a.csv", "\r\n".join(lines) + "\r\n")
    write_text(tmp_path / "inbox/crm/a.csv", "city,signup_date,email,name,customer_id")
    deliveries.run_ingestion(
        lake, deliveries.read_landing_files(spark, str(tmp_path / "inbox"))
    )

    assert_rows(
        lake.read("landing/header_drift"),
        [
            (
                "billing/a.csv",
                "billing",
                "transaction_id,customer_id,status",
                "note",
                True,
            ),
            ("crm/a.csv", "crm", "", "", False),
        ],
    )
    types_df = lake.read("landing/column_types").filter(
        "file_name = 'billing/a.csv' AND position > 2"
    )
    assert_rows(
        types_df.drop("file_name"), [(3, "note", 1, "string"), (4, "_no", 2, "integer")]
    )
    loaded_df = lake.read("landing/billing/table=loaded")
    assert_rows(
        loaded_df.select("file_name", "line_no", "amount", "transaction_date"),
        [("billing/a.csv", 2, 1.5, date(2024, 1, 2))],
    )
    rejected_df = lake.read("landing/billing/table=rejected")
    assert_rows(
        rejected_df.select("line_no", "outcome", "bad_column", "line"),
        [(4, "bad_value", "amount", "N/A,,,2"), (5, "malformed", None, '1,"x')],
    )


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    write_text(
        tmp_path / "analytics/née [1] 5%.csv",
        "date,total_customers,total_revenue,avg_transaction",
    )
    write_text(tmp_path / "analytics/empty.csv", "")
    report_df = deliveries.header_drift(
        deliveries.read_landing_files(spark, str(tmp_path))
    )
    assert report_df.count() == 2
    assert_rows(
        report_df.filter("drift_detected").select("file_name", "missing_columns"),
        [("analytics/empty.csv", "date,total_customers,total_revenue,avg_transaction")],
    )
