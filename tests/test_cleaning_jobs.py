"""Tests for the jobs that clean a single CSV export. All people and products are synthetic."""

import csv
from pathlib import Path

from tallymark.plans.catalog import listings, price_list
from tallymark.plans.shop import orders
from tallymark.plans.staff import bonuses
from tests.support import assert_rows, collect_rows, write_text


def read_exported_lines(lake, name):
    """Return the distinct rows in a CSV directory, parsed independently of Spark."""
    rows = set()
    for path in Path(lake.path(name)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows.update(map(tuple, csv.reader(file)))
    return rows


def test_bonus_export_counts_eligible_employees_before_dropping_incomplete_rows(
    lake, tmp_path
):
    staff_csv = (
        "id,name,age,salary,department\n"
        "1, Ada ,26,1000,\n1, Ada ,26,1000,\n"
        "2,Bo,25,1000,x\n3,,40,1000,x\n4,Cy,40,NaN,x\n5,Di,,1,x\n"
    )
    result_df = bonuses.export_bonuses(
        lake, write_text(tmp_path / "staff.csv", staff_csv)
    )
    expected_row = (1, " Ada ", 26, 1000.0, 100.0, "staff")
    assert_rows(result_df, [(*expected_row, 4)] * 2)
    assert_rows(lake.read(bonuses.BONUS_TABLE), [expected_row] * 2)
    assert read_exported_lines(lake, bonuses.BONUS_CSV) == {
        tuple(map(str, expected_row))
    }


def test_price_report_aggregates_undiscounted_prices(lake, tmp_path):
    offers_csv = (
        "Item,Category,Price\npen,a,10\npen,a,10\npen,a,0\nink,A,NaN\n,a,3\ncup,a ,5\n"
    )
    report_df = price_list.run_price_report(
        lake, write_text(tmp_path / "offers.csv", offers_csv)
    )
    assert_rows(report_df, [("a", 2, 5.0, 0.0, 10.0), ("a ", 1, 5.0, 5.0, 5.0)])
    stored_df = lake.read(price_list.OFFERS_TABLE).select("product", "discount_price")
    assert_rows(stored_df, [("pen", 9.0), ("pen", 0.0), ("cup", 4.5)])


def test_catalog_deduplicates_before_cleaning_prices(lake, tmp_path):
    sizes = '"[{""size"":""M,\nL""}]"'
    listings_csv = "initial_price,discount,final_price,sizes\n" + "".join(
        f"{prices},{sizes}\n"
        for prices in ['2899,35,"""₹2,899.00"""'] * 2
        + ["2899,35,₹2899", "NaN,5,Sold out"]
    )
    catalog_df = listings.export_catalog(
        lake, write_text(tmp_path / "listings.csv", listings_csv)
    )
    prices = collect_rows(
        catalog_df.select("final_price", "calculated_final_price").orderBy(
            "final_price"
        )
    )
    assert prices == [(None, None), (2899.0, 1884.35), (2899.0, 1884.35)]
    assert {row[3] for row in read_exported_lines(lake, listings.CATALOG_TABLE)} == {
        "sizes",
        '[{"size":"M,\nL"}]',
    }


def test_shop_reports_are_built_from_cleaned_orders(lake, tmp_path):
    orders_csv = (
        "order_id,customer,product,order_date,quantity,price\n"
        "1,ada,pen,2024-01-05,2,1.50\n1,ada,pen,2024-01-05,2,1.50\n"
        "2,ada,ink,2024-01-09,,4\n2,ada,ink,2024-01-09,0,4\n3,,pen,,-1,1.50\n"
    )
    assert_rows(
        orders.run_analytics(lake, write_text(tmp_path / "orders.csv", orders_csv)),
        [
            ("customer_spend", "ada", 3),
            ("customer_spend", None, -1.5),
            ("product_revenue", "pen", 1.5),
            ("product_revenue", "ink", 0),
            ("active_customers", "2024-01", 1),
            ("active_customers", None, 0),
        ],
    )
    saved_totals = {
        row[-1] for row in read_exported_lines(lake, orders.CLEANED_ORDERS_TABLE)
    }
    assert saved_totals == {"total_amount", "3.00", "0.00", "-1.50"}
