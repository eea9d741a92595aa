"""Tests for clustering web shop customers by recency, frequency and monetary value (RFM)."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tallymark.plans.shop.orders import clean_orders
from tallymark.plans.shop.segments import cluster_customers
from tallymark.sources.tables import SHOP_ORDERS
from tests.support import assert_rows, create_dataframe, get_sample_dir


def squared_error(groups):
    return sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
    )


def assert_valid_clusters(orders_df):
    customers = (
        cluster_customers(orders_df).orderBy("recency_days", "customer").collect()
    )

    orders = defaultdict(list)
    for order in orders_df.dropna(subset=["customer", "order_date"]).collect():
        orders[order.customer].append(order)
    last_dates = {
        name: max(order.order_date for order in rows) for name, rows in orders.items()
    }
    as_of = max(last_dates.values())
    expected_rfm = [
        (
            name,
            (as_of - last_dates[name]).days,
            len(rows),
            sum(row.total_amount for row in rows),
        )
        for name, rows in orders.items()
    ]
    assert_rows([customer[:4] for customer in customers], expected_rfm)

    logs = np.log1p(
        np.array([customer[1:4] for customer in customers], dtype=float).clip(0)
    )
    points = (logs - logs.mean(axis=0)) / np.where(
        np.ptp(logs, axis=0), logs.std(axis=0), np.inf
    )
    labels = np.array([customer.cluster for customer in customers])
    cluster_ids = np.unique(labels)
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert len(cluster_ids) >= min(4, len(np.unique(points, axis=0)))

    clusters = [points[labels == cluster_id] for cluster_id in cluster_ids]
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (cluster_ids[np.argmin(distances, axis=0)] == labels).mean() >= 0.99
    assert squared_error(clusters) <= squared_error(np.array_split(points, 4)) + 1e-9


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_clusters_converge_and_are_no_worse_than_recency_quartiles(
    spark, odd_tables, tables
):
    data_dir = odd_tables if tables == "odd" else get_sample_dir("sf0.01")
    assert_valid_clusters(clean_orders(SHOP_ORDERS.read(spark, data_dir)))


@pytest.mark.parametrize(
    "quantities",
    [[1] * 300 + [2, 3, 900], [1] * 9, [5], [1, 1, 50, 50, 400, 9000]],
    ids=["few differ", "all alike", "one customer", "six customers"],
)
def test_clustering_handles_few_distinct_points(spark, quantities):
    rows = [
        (n, f"c{n}", "pen", date(2024, 1, 1), q, Decimal(3))
        for n, q in enumerate(quantities)
    ]
    assert_valid_clusters(
        clean_orders(create_dataframe(spark, rows, SHOP_ORDERS.schema))
    )
