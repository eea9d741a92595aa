"""Tests comparing approximate aggregations with exact results computed in Python."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallymark.operators import sketches
from tallymark.plans.monitoring import queries as monitoring
from tallymark.plans.quality.queries import clean_billing
from tallymark.plans.retail.queries import approx_column_cardinality
from tallymark.sources.tables import STORE_LINES
from tests.support import assert_rows, get_sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else get_sample_dir("sf0.01")


def assert_quantile(estimate, values, probability):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (probability + 0.001) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (probability - 0.001) * len(
        values
    )


def assert_approx_equal(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def test_summary_per_status(spark, data_dir):
    amounts = defaultdict(list)
    for row in clean_billing(spark, data_dir).collect():
        amounts[row.status] += [] if row.amount is None else [row.amount]
    summary = monitoring.approx_describe(spark, data_dir).collect()
    assert {row.status for row in summary} == set(amounts)
    for row in summary:
        values = amounts[row.status]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean_value == pytest.approx(statistics.mean(values))
        assert row.std_value == pytest.approx(statistics.stdev(values))
        for name, probability in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert_quantile(row[name], values, probability)


def test_quantiles_per_period(spark, data_dir):
    rows = (
        clean_billing(spark, data_dir)
        .select("transaction_date", "amount")
        .dropna()
        .collect()
    )
    latest_date = max(day for day, _ in rows)
    amounts = defaultdict(list)
    for day, amount in rows:
        amounts[(latest_date - day).days // 90].append(amount)
    drift_rows = monitoring.approx_quantile_drift(spark, data_dir).collect()
    periods = {row.period: row for row in drift_rows}
    assert set(periods) == set(amounts)
    for period, row in periods.items():
        assert row.row_count == len(amounts[period])
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_quantile(row[name], amounts[period], probability)
        prev_p50 = periods[period + 1].p50 if period + 1 in periods else None
        shift = (
            pytest.approx(100 * abs(row.p50 - prev_p50) / abs(prev_p50))
            if prev_p50
            else None
        )
        assert row.median_shift_pct == shift


def test_active_customers(spark, data_dir):
    payers = defaultdict(list)
    for row in clean_billing(spark, data_dir).collect():
        if row.status == "completed" and None not in (
            row.customer_id,
            row.transaction_date,
        ):
            payers[row.transaction_date].append(row.customer_id)
    days = monitoring.approx_active_customers(spark, data_dir).collect()
    assert {day.date: day.row_count for day in days} == {
        d: len(ids) for d, ids in payers.items()
    }
    for day in days:
        window = (payers.get(day.date - timedelta(offset), ()) for offset in range(30))
        assert_approx_equal(day.daily_customers, len(set(payers[day.date])))
        assert_approx_equal(day.trailing_customers, len(set().union(*window)))


def test_column_cardinality(spark, data_dir):
    lines = STORE_LINES.read(spark, data_dir).collect()
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == STORE_LINES.columns
    for name, non_null_count, estimate in estimates:
        values = [line[name] for line in lines if line[name] is not None]
        assert estimate <= non_null_count == len(values)
        assert_approx_equal(estimate, len(set(values)))


def test_cardinality_of_unique_blank_and_null_columns(spark):
    df = spark.range(300_000).selectExpr(
        "id", "'' AS blank", "CAST(NULL AS date) AS nothing"
    )
    estimates = [
        row.distinct_estimate for row in sketches.column_cardinality(df).collect()
    ]
    assert_approx_equal(estimates[0], 300_000)
    assert estimates[1:] == [1, 0]


def test_heavy_hitters_includes_key_at_threshold_among_many_rare_keys(spark):
    df = spark.range(0, 40_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id < 200 THEN -2 WHEN id % 3 = 0 THEN -3 "
        "ELSE id END AS key"
    )
    counts = Counter(row.key for row in df.collect())
    assert (counts[-1], counts[-2]) == (200, 199)
    expected = [(key, counts[key], 40_000) for key in (-1, -3)]
    assert_rows(sketches.heavy_hitters(df, "key", 0.005), expected)
