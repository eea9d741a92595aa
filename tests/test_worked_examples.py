"""Test reports against hand-calculated results on small synthetic tables with ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymark.registry import reports
from tallymark.sources import tables
from tests.support import assert_rows, create_dataframe

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))

TABLES = {
    "crm": tables.CRM_CUSTOMERS,
    "own_list": tables.BILLING_CUSTOMERS,
    "billing": tables.BILLING_TRANSACTIONS,
    "analytics": tables.ANALYTICS_DAILY,
    "changes": tables.CRM_UPDATES,
    "orders": tables.SHOP_ORDERS,
    "lines": tables.STORE_LINES,
    "listings": tables.PRODUCT_LISTINGS,
}


def jan_date(day):
    return date(2024, 1, day)


def at(hour):
    return datetime(2025, 1, 1, hour)


def line(
    row_id,
    order_id,
    order_date,
    customer_id,
    region,
    product_id,
    sales,
    **extra_columns
):
    return {
        "row_id": row_id,
        "order_id": order_id,
        "order_date": order_date,
        "customer_id": customer_id,
        "region": region,
        "product_id": product_id,
        "sales": sales and Decimal(sales),
        **extra_columns,
    }


ROWS = {
    "crm": [
        (1, "Bo", "bo@example.com", "2020-01-01", "N/A"),
        (1, "Bo", "UNKNOWN", "2021-01-01", "Elm"),
        (1, "Al", None, "2021-01-01", "Elm"),
        (2, "Cy", None, "soon", None),
        (2, "Cy", None, "soon", None),
        (None, "Nobody", None, None, None),
    ],
    "own_list": [(2, "cy", "", " 2019-05-05 ", None), (3, "Di", None, None, "Bay")],
    "changes": [
        (1, 1, at(5), 1, "Bob", None, None, None),
        (1, 1, at(5), 1, "Bob", None, None, None),
        (2, 1, at(5), 1, "Rob", None, None, None),
        (3, 2, at(4), 1, "Late", None, None, None),
        (4, 2, at(6), None, "Lost", None, None, None),
    ],
    "billing": [
        (10, 1, "50", "2024-01-01", "completed", jan_date(2)),
        (10, 1, "50.00", "2024-01-01", "completed", FEB),
        (11, 1, "50", "2024-01-01", "completed", jan_date(2)),
        (None, 9, "0.125", "2024-01-01", "completed", jan_date(3)),
        (None, None, "0.125", "2024-01-01", "completed", jan_date(2)),
        (12, 9, "N/A", "someday", "pending", jan_date(2)),
        (12, 9, "7", "someday", "completed", jan_date(2)),
    ],
    "analytics": [("2024-01-01", "1", "100", "50"), ("2024-01-01", "1", None, None)],
    "orders": [
        (1, "a", "pen", jan_date(5), 2, Decimal(5)),
        (1, "a", "pen", jan_date(5), 2, Decimal(5)),
        (2, "b", "pen", jan_date(31), -4, Decimal(5)),
        (3, "b", "pen", FEB, 6, Decimal(5)),
        (4, "c", "pen", APR, None, Decimal(5)),
        (5, "A", None, None, 1, Decimal(99)),
        (6, None, "ink", MAR, 1, None),
        (7, None, "ink", APR, 1, Decimal(3)),
    ],
    "lines": [
        line(1, "o1", JAN, "a", "West", "p", 10, quantity=3, ship_date=jan_date(4)),
        line(2, "o1", JAN, "a", "East", "p", 10, quantity=3, ship_date=jan_date(4)),
        line(3, "o2", None, "a", "South", "q", 10, profit=Decimal(-1)),
        line(4, "o3", FEB, "b", "East", None, 20),
        line(5, "o4", FEB, None, None, "q", None),
    ],
    "listings": [
        {
            "product_id": 1,
            "product_details": '{"Fit": " Slim\\u00e9 ", "Care": null, "Fit": "NA"}',
            "amount_of_stars": '{"5": 12}',
            "more_offers": '[{"offer_name": "10% off"}, {"offer_name": "10% off"}]',
            "sizes": '[{"size": 38}]',
        },
        {
            "product_id": 1,
            "product_details": "",
            "more_offers": "[]",
            "sizes": '[{"size": "S"}]',
        },
        {
            "product_id": 2,
            "product_details": "{'Fit': 'Slim'}",
            "amount_of_stars": '{"5": 1} and more',
            "product_specifications": '[{"specification_name": "Age"}, 5]',
            "more_offers": "[null]",
            "sizes": '{"size": "S"}',
        },
        {"sizes": '[{"size": "S"}]'},
    ],
}

EXPECTED = {
    "mismatch_attribution": [(JAN, 100.0, 150.25, 50.0, 0.25, 50.13)],
    "monthly_quality_trend": [(JAN, 6, 1, 2, 4, 1, 1), (FEB, 1, 0, 0, 0, 1, 1)],
    "missing_records": [
        (1, True, False, 3, FEB),
        (3, False, True, 0, None),
        (9, False, False, 3, jan_date(3)),
    ],
    "billing_corrections": [
        (12, jan_date(2), jan_date(2), None, 7.0, "pending", "completed")
    ],
    "double_charges": [(1, JAN, 50.0, 2, 10)],
    "delivery_lag": [(1, 3, 3, 60.0), (2, 1, 4, 80.0), (31, 1, 5, 100.0)],
    "billing_list_comparison": [
        ("crm", 6, 3, 4, 3, 5, 4, 57.14),
        ("billing", 2, 0, 7, 2, 2, 1, 100.0),
    ],
    "duplicate_surplus": [("crm", 3), ("billing", 3)],
    "orphan_rate_by_status": [("completed", 6, 3, 50.0), ("pending", 1, 1, 100.0)],
    "undated_amounts": [(12, 9, 7.0, None, "completed", jan_date(2))],
    "value_mismatches": [
        (2, "name", "Cy", "cy"),
        (2, "signup_date", None, "2019-05-05"),
    ],
    "crm_resolve_duplicates": [
        (1, "Al", None, date(2021, 1, 1), "Elm", 3),
        (2, "Cy", None, None, None, 2),
    ],
    "customer_timeline": [
        (1, "Late", None, None, None, 1, at(4), at(5)),
        (1, "Bob", None, None, None, 2, at(5), at(5)),
        (1, "Rob", None, None, None, 3, at(5), None),
    ],
    "customer_master_run": [
        (1, "Rob", None, None, None, True, False, "", ""),
        (2, "Cy", None, date(2019, 5, 5), None, True, True, "signup_date", "name"),
        (3, "Di", None, None, "Bay", False, True, "name,city", ""),
    ],
    "cohort_retention": [(JAN, 0, 2, 2, 1.0), (JAN, 1, 1, 2, 0.5), (APR, 0, 1, 1, 1.0)],
    "product_revenue_trend": [
        ("pen", JAN, Decimal("-10.00"), None, None),
        ("pen", FEB, Decimal("30.00"), Decimal("-10.00"), 400.0),
        ("pen", APR, Decimal("0.00"), None, None),
        ("ink", MAR, Decimal("0.00"), None, None),
        ("ink", APR, Decimal("3.00"), Decimal("0.00"), None),
    ],
    "customer_spend_segments": [("c", 0, 1), ("a", 10, 2), ("b", 10, 2), ("A", 99, 4)],
    "enrich_orders": [
        ("o1", JAN, "a", "p", 10, 3, None, None, "East", None, None, 30, 3),
        ("o2", None, "a", "q", 10, None, None, None, "East", None, None, None, None),
    ],
    "catalog_attributes": [
        (1, "product_details", "Fit", " Slimé "),
        (1, "product_details", "Fit", "NA"),
        (1, "product_details", "Care", None),
        (1, "amount_of_stars", "5", "12"),
        (1, "more_offers", "10% off", None),
        (1, "sizes", "size", "38"),
        (1, "sizes", "size", "S"),
    ],
    "sales_totals": [(4, 40, -1)],
    "customer_totals": [("a", 2, 20, -1), ("b", 1, 20, None), (None, 1, None, None)],
    "orders_by_value": [
        ("a", "o1", 10, 1),
        ("a", "o2", 10, 2),
        ("b", "o3", 20, 1),
        (None, "o4", None, 1),
    ],
    "loyalty_tiers": [("a", 2, 1), ("b", 1, 2)],
    "top_customer_per_region": [("East", "a", None, 20), ("East", "b", None, 20)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("examples"))
    for name, table in TABLES.items():
        rows = [
            map(row.get, table.columns) if isinstance(row, dict) else row
            for row in ROWS[name]
        ]
        create_dataframe(spark, rows, table.schema).write.parquet(table.path(base_dir))
    return base_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    assert_rows(reports()[name](spark, data_dir), EXPECTED[name])


def test_invalid_records_are_quarantined(spark, data_dir, lake):
    for name in ("catalog_attributes", "customer_master_run"):
        reports()[name](spark, data_dir, lake.base)
    assert_rows(
        lake.read("catalog/attributes/table=unreadable").select("product_id"),
        [(2,)] * 5,
    )
    assert_rows(
        lake.read("gold/customers_without_id").select("source", "name"),
        [("crm", "Nobody"), ("changes", "Lost")],
    )
