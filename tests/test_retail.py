"""Tests for the retail job and report sort order. Customer data is synthetic."""

from decimal import Decimal

import pytest

from tallymark.plans.retail.analysis import run_analysis
from tallymark.plans.retail.staging import load_export
from tallymark.plans.retail.star import Star
from tallymark.registry import reports
from tallymark.sources.csv_files import write_csv
from tallymark.sources.tables import STORE_LINES
from tests.support import assert_rows, create_dataframe, get_sample_dir


def lines(spark, *rows):
    padded_rows = [[row.get(name) for name in STORE_LINES.columns] for row in rows]
    return create_dataframe(spark, padded_rows, STORE_LINES.schema)


@pytest.fixture
def export(spark, tmp_path):
    """Write a CSV with one customer at two addresses, a duplicate line and two invalid lines."""
    ada = {
        "customer_id": "c1",
        "customer_name": "Ada",
        "region": "West",
        "product_id": "p1",
    }
    df = lines(
        spark,
        {**ada, "row_id": 1, "order_id": "o1", "city": "Elm", "sales": Decimal(10)},
        {**ada, "row_id": 2, "order_id": "o1", "city": "Elm", "sales": Decimal(10)},
        {
            **ada,
            "order_id": "o2",
            "city": "Bay",
            "sales": Decimal(20),
            "postal_code": "00120",
        },
        {
            **ada,
            "postal_code": "1234567890 ",
            "product_name": "x" * 256,
            "sales": Decimal(5),
        },
        {"order_id": "o" * 21},
    )
    write_csv(df, str(tmp_path / "export"))
    return str(tmp_path / "export")


def test_rows_exceeding_length_limits_are_rejected_without_truncation(lake, export):
    staged = load_export(lake, export)
    assert dict(staged.loaded.dtypes) == STORE_LINES.types
    assert_rows(staged.loaded.select("postal_code").dropna(), [("00120",)])
    assert_rows(
        lake.read("retail/staging/table=rejected").select(
            "overlong_column", "product_name"
        ),
        [("postal_code", "x" * 256), ("order_id", None)],
    )


def test_second_address_causes_join_fanout_unless_keys_are_deduplicated(lake, export):
    def get_control_totals(**options):
        return {
            name: totals
            for name, *totals in run_analysis(lake, export, **options).collect()
        }

    totals = get_control_totals()
    assert len(totals) == 13
    assert totals["customer_sales_rank"] == [1, 60]
    assert totals["customer_leaderboard"] == [2, 60]
    assert totals["customers_above_average"] == [0, None]
    assert_rows(Star.read(lake).fanout(), [("customers", "c1", 2, 2, 30, 30)])

    totals = get_control_totals(unique_keys=True)
    assert totals["customer_sales_rank"] == totals["customer_leaderboard"] == [1, 30]
    assert_rows(lake.read("retail/reports/top_customers"), [("Ada", None, "West", 30)])


def test_published_star_schema_is_queryable_with_sql(spark, lake):
    for sales in (Decimal(1), Decimal(2)):
        export_df = lines(
            spark, {"customer_id": "c1", "region": "West", "sales": sales}
        )
        Star.split(export_df).publish(lake, "shown")
    result_df = spark.sql(
        "SELECT region, sales FROM shown.orders NATURAL JOIN shown.customers"
    )
    assert_rows(result_df, [("West", 2)])


def desc_nulls_last_key(value):
    return value is None, -(value or 0)


def up(value):
    return value is None, value


SORT_KEYS = {
    "sales_vs_average": lambda row: desc_nulls_last_key(row.diff_from_avg),
    "customer_sales_summary": lambda row: desc_nulls_last_key(row.total_sales),
    "above_average_margin": lambda row: desc_nulls_last_key(row.total_sales),
    "customer_sales_rank": lambda row: row.sales_rank,
    "customer_leaderboard": lambda row: row.sales_rank,
    "customer_region_rank": lambda row: (up(row.region), row.region_rank),
    "single_order_customers": lambda row: up(row.region),
    "monthly_sales_trend": lambda row: up(row.month),
    "lines_in_order": lambda row: list(map(up, row)),
    "product_revenue": lambda row: desc_nulls_last_key(row.revenue),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_have_expected_sort_order(spark, odd_tables, name):
    for data_dir in (odd_tables, get_sample_dir("sf0.001")):
        keys = list(map(SORT_KEYS[name], reports()[name](spark, data_dir).collect()))
        assert keys and keys == sorted(keys)
