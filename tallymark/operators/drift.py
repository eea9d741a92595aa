"""Detect drift in a table's row volume and value distribution over time.

Periods are counted back from the latest date in the data, never from the current date, so runs
are reproducible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofweek,
    floor,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from tallymark.functions.arithmetic import exact_sum, null_to_false, relative_difference
from tallymark.operators.series import fill_missing_dates, with_trailing_aggregates
from tallymark.operators.sketches import (
    group_for_partial_merge,
    merge_quantile_sketches,
    quantile_sketch,
    extract_quantiles,
)
from tallymark.sources.scratch import materialize


@dataclass(frozen=True)
class DriftLimits:
    """Lookback windows and alert thresholds for drift detection."""

    baseline_days: int = 30
    z_score: float = 3.0
    period_days: int = 90
    mean_shift_pct: float = 15.0
    std_shift_pct: float = 25.0

    def __post_init__(self) -> None:
        if self.baseline_days < 2 or self.period_days < 1:
            raise ValueError(
                "a baseline needs two days or more, and a period one or more"
            )


DEFAULT_THRESHOLDS = DriftLimits()

_TRACKED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def score_volume(
    counts: DataFrame, thresholds: DriftLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the z-score of each date's ``row_count`` against a trailing baseline.

    ``counts`` should be materialized. Days without a full baseline get no score. If the baseline
    has zero variance, any count that differs from it is flagged.
    """
    baseline = {
        "baseline_mean": avg("row_count"),
        "baseline_std": stddev_samp("row_count"),
    }
    daily = with_trailing_aggregates(
        fill_missing_dates(counts),
        unix_date("date"),
        thresholds.baseline_days,
        {**baseline, "days": F.count("*")},
    )
    is_full = col("days") == thresholds.baseline_days
    daily = daily.withColumns(
        {name: when(is_full, col(name)) for name in baseline}
    ).drop("days")
    deviation = col("row_count") - col("baseline_mean")
    z_score = try_divide(deviation, col("baseline_std"))
    has_drift = null_to_false(
        coalesce(F.abs(z_score) > thresholds.z_score, deviation != 0)
    )
    return daily.withColumns({"z_score": z_score, "drift_flag": has_drift})


def volume_alerts(
    counts: DataFrame, thresholds: DriftLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the days flagged by :func:`score_volume`, labelled as a ``spike`` or a ``drop``."""
    direction = when(col("row_count") > col("baseline_mean"), "spike").otherwise("drop")
    flagged = score_volume(counts, thresholds).filter("drift_flag")
    return flagged.drop("z_score", "drift_flag").withColumn("direction", direction)


def fit_weekly_trend(
    counts: DataFrame, thresholds: DriftLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Fit a linear trend with per-weekday intercepts to daily counts and flag anomalies.

    ``counts`` should be materialized. The least-squares fit has a closed form: after centring each
    weekday on its own means, the shared slope is that of a regression through the origin.
    """
    day = unix_date("date")
    count = col("row_count")
    by_weekday = Window.partitionBy(dayofweek("date"))
    centred = materialize(
        fill_missing_dates(counts).withColumns(
            {
                "x": day - avg(day).over(by_weekday),
                "y": count - avg(count).over(by_weekday),
            }
        )
    )
    x, y = col("x"), col("y")
    slope = centred.agg(zeroifnull(try_divide(F.sum(x * y), F.sum(x * x)))).scalar()
    fitted = centred.withColumn("residual", y - slope * x)
    residual = col("residual")
    rmse = fitted.agg(sqrt(avg(residual * residual))).scalar()
    # Counts are integers, so always tolerate a rounding residual of up to 0.5.
    is_anomaly = F.abs(residual) > greatest(thresholds.z_score * rmse, lit(0.5))
    return fitted.select(
        "date",
        count,
        (count - residual).alias("expected_rows"),
        is_anomaly.alias("anomaly_flag"),
    )


def daily_moments(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    """Compute and materialize the ``row_count`` and the moments of ``amount_col`` per ``date``.

    Period boundaries are known only after the table has been scanned. Rolling daily aggregates up
    into periods avoids a second scan.
    """
    daily = df.groupBy(col(date_col).alias("date")).agg(*moment_aggregates(amount_col))
    return materialize(daily).dropna(subset="date")


def moment_aggregates(amount_col: str) -> list[Column]:
    """Return the aggregate expressions used by :func:`daily_moments`."""
    return [
        F.count("*").alias("row_count"),
        F.count(amount_col).alias("size"),
        exact_sum(amount_col).alias("sum"),
        var_pop(amount_col).alias("variance"),
        F.min(amount_col).alias("low"),
        F.max(amount_col).alias("high"),
    ]


def merge_moments(group_moments: DataFrame) -> DataFrame:
    """Merge per-group :func:`moment_aggregates` into a few materialized rows per ``date``.

    Equal-sized groups have equal weight, so their between-group variance is a plain aggregate.
    """
    merged = group_moments.groupBy("date", col("size").alias("group_size")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("size").alias("size"),
        exact_sum("sum").alias("sum"),
        (avg("variance") + var_pop(try_divide("sum", "size"))).alias("variance"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return materialize(merged.drop("group_size")).dropna(subset="date")


def score_distribution(
    daily: DataFrame, thresholds: DriftLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each full period's mean and standard deviation with those of the previous period.

    ``daily`` is the output of :func:`daily_moments`. ``compared`` indicates whether the previous
    period exists and has non-null amounts.
    """
    periods = with_trailing_aggregates(
        _pool_moments(daily.filter(col("size") > 0), thresholds.period_days),
        -col("period"),
        1,
        {"mean_before": F.max("mean_amount"), "std_before": F.max("std_amount")},
    )
    mean_shift = 100 * relative_difference("mean_amount", "mean_before")
    std_shift = 100 * relative_difference("std_amount", "std_before")
    has_drift = (mean_shift > thresholds.mean_shift_pct) | (
        std_shift > thresholds.std_shift_pct
    )
    return periods.withColumns(
        {
            "mean_shift_pct": mean_shift,
            "std_shift_pct": std_shift,
            "drift_flag": null_to_false(has_drift),
            "compared": col("mean_before").isNotNull(),
        }
    ).drop("mean_before", "std_before")


def _pool_moments(daily: DataFrame, period_days: int) -> DataFrame:
    """Pool daily moments into full periods, combining within-day and between-day variance."""
    span = daily.agg(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()
    size = col("size")
    by_period = Window.partitionBy("period")
    with_period = (
        daily.withColumn("span", span)
        .withColumn("period", _period_index(col("date"), col("span.last"), period_days))
        .withColumn("period_end", date_sub("span.last", col("period") * period_days))
        .withColumn("period_start", date_sub("period_end", period_days - 1))
        .filter(col("period_start") >= col("span.first"))
        .withColumn(
            "centre", F.sum("sum").over(by_period) / F.sum(size).over(by_period)
        )
    )
    raw_sum_sq = F.sum(
        size * (col("variance") + (col("sum") / size - col("centre")) ** 2)
    )
    sum_sq = when(F.min("low") < F.max("high"), raw_sum_sq).otherwise(0.0)
    return with_period.groupBy("period", "period_start", "period_end").agg(
        F.sum(size).alias("row_count"),
        (exact_sum("sum") / F.sum(size)).alias("mean_amount"),
        sqrt(try_divide(sum_sq, F.sum(size) - 1)).alias("std_amount"),
    )


def track_quantiles(
    df: DataFrame,
    date_col: str,
    amount_col: str,
    thresholds: DriftLimits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the approximate median, upper quantiles and median shift for each period.

    The table is scanned once to build daily sketches, which are then merged into periods.
    """
    # Filter invalid rows after aggregating; filtering first would parse their strings twice.
    daily = group_for_partial_merge(df, col(date_col).alias("date")).agg(
        F.count(amount_col).alias("size"), quantile_sketch(amount_col).alias("sketch")
    )
    daily = materialize(daily).filter(col("date").isNotNull() & (col("size") > 0))
    latest_date = daily.agg(F.max("date")).scalar()
    periods = (
        daily.groupBy("date")
        .agg(
            F.sum("size").alias("size"),
            merge_quantile_sketches("sketch").alias("sketch"),
        )
        .withColumn(
            "period", _period_index(col("date"), latest_date, thresholds.period_days)
        )
        .groupBy("period")
        .agg(
            F.sum("size").alias("row_count"),
            merge_quantile_sketches("sketch").alias("sketch"),
        )
        .select("period", "row_count", *extract_quantiles("sketch", _TRACKED_QUANTILES))
    )
    return (
        with_trailing_aggregates(periods, -col("period"), 1, {"before": F.max("p50")})
        .withColumn("median_shift_pct", 100 * relative_difference("p50", "before"))
        .drop("before")
    )


def _period_index(date: Column, latest_date: Column, period_days: int) -> Column:
    return floor(datediff(latest_date, date) / period_days).cast("int")
