"""Tests for drift detection, the weekly trend model and outlier removal."""

import random
import statistics
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest

from tallymark.operators import drift
from tallymark.operators.outliers import monthly_normal_range
from tests.support import assert_rows, create_dataframe

START_DATE = date(2023, 1, 1)


def daily(spark, counts):
    rows = [
        (START_DATE + timedelta(offset), count)
        for offset, count in enumerate(counts)
        if count
    ]
    return create_dataframe(spark, rows, "date date, row_count bigint")


def test_outage_after_constant_baseline_triggers_drop_alert(spark):
    alerts_df = drift.volume_alerts(daily(spark, [5] * 31 + [0, 5]))
    assert_rows(alerts_df, [(date(2023, 2, 1), 0, 5.0, 0.0, "drop")])


def test_days_without_a_full_baseline_are_not_scored(spark):
    scores_df = drift.score_volume(daily(spark, [1] * 29 + [900]))
    assert_rows(
        scores_df.drop("date", "row_count").distinct(), [(None, None, None, False)]
    )


def test_std_shift_is_null_for_zero_variance_baseline(spark):
    amounts = [(0, 5.0), *[(1, 0.1)] * 3, *[(2, 0.1)] * 7, (3, 0.1), (4, 0.11)]
    df = create_dataframe(
        spark,
        [(START_DATE + timedelta(d), x) for d, x in amounts],
        "day date, x double",
    )
    periods_df = drift.score_distribution(
        drift.daily_moments(df, "day", "x"), drift.DriftLimits(period_days=2)
    )
    assert_rows(
        periods_df.select(
            "period", "row_count", "mean_shift_pct", "std_shift_pct", "drift_flag"
        ),
        [(0, 2, 5.0, None, False), (1, 10, None, None, False)],
    )


@pytest.mark.parametrize("days", [1, 5, 100])
def test_weekly_trend_matches_least_squares_fit(spark, days):
    rng = random.Random(days)
    counts = [
        50 + d + 9 * (d % 7) + rng.randrange(5) + 300 * (d == 40) for d in range(days)
    ]
    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(days)]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counts)[0]
    expected = [
        (START_DATE + timedelta(d), counts[d], float(fitted[d]), d == 40)
        for d in range(days)
    ]
    assert_rows(drift.fit_weekly_trend(daily(spark, counts)), expected)


def test_thresholds_reject_single_day_baseline():
    with pytest.raises(ValueError):
        drift.DriftLimits(baseline_days=1)


def compute_trimmed_stats(amounts):
    """Iteratively remove 3-sigma outliers in exact arithmetic and return summary statistics."""
    values, iterations = list(map(Fraction, amounts)), 0
    while len(values) > 1:
        mean, variance = statistics.mean(values), statistics.variance(values)
        inliers = [amount for amount in values if (amount - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    values = list(map(float, values))
    stddev = statistics.stdev(values) if len(values) > 1 else None
    stats = statistics.mean(values), stddev, min(values), max(values)
    return len(amounts), len(amounts) - len(values), iterations, *stats


def test_monthly_normal_range_matches_exact_reference(spark):
    rng = random.Random(5)
    monthly_amounts = [
        [round(rng.lognormvariate(3, 1), 2) for _ in range(500)],
        [7.5],
        [0.1] * 30,
        [0.1] * 30 + [1e15],
        [0.0] * 17 + [1.0, -1.0],
        [1e9 + rng.random() for _ in range(50)] + [-4e18, 1e9 + 9],
    ]
    rows = [
        (date(2023, month, 9), x)
        for month, amounts in enumerate(monthly_amounts, 1)
        for x in amounts
    ]
    df = create_dataframe(
        spark, [*rows, (None, 1.0), (date(2023, 9, 9), None)], "day date, x double"
    )
    expected = [
        (date(2023, month, 1), *compute_trimmed_stats(amounts))
        for month, amounts in enumerate(monthly_amounts, 1)
    ]
    assert_rows(monthly_normal_range(df, "day", "x"), expected)
