"""Find the normal range of an amount by iterative outlier removal (sigma clipping)."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from tallymark.functions.columns import month_start
from tallymark.operators.duplicates import count_by_key
from tallymark.sources.scratch import materialize

# Sums of squares are computed around a centre. If the mean is more than this many standard
# deviations from it, cancellation loses too much precision and the month is recomputed around its
# mean. The standard deviation is floored at the mean's floating-point precision, so rounding error
# alone cannot cause endless recentring.
_RECENTRE_THRESHOLD = 100

# Prevents rounding error from excluding an amount that lies exactly on a bound.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12

_COMPUTE_STATS_SQL = """
    WITH sums AS (
        SELECT /*+ BROADCAST(b) */
            month, row_count, rounds, centre,
            sum(copies) AS kept,
            sum(copies * (amount - centre)) AS offsets,
            sum(copies * (amount - centre) * (amount - centre)) AS squares,
            min(amount) AS min_amount,
            max(amount) AS max_amount
        FROM {amounts} JOIN {bounds} b USING (month)
        WHERE amount BETWEEN low AND high
        GROUP BY month, row_count, rounds, centre
    )
    SELECT
        month, row_count, row_count - kept AS outlier_rows, rounds,
        centre + offsets / kept AS mean_amount,
        sqrt(try_divide(greatest(squares - offsets * offsets / kept, 0), kept - 1)) AS std_amount,
        min_amount, max_amount, centre
    FROM sums
"""

_TIGHTEN_BOUNDS_SQL = """
    WITH judged AS (
        SELECT
            *,
            abs(mean_amount - centre)
                > :off_centre * greatest(std_amount, :last_digit * abs(mean_amount)) AS imprecise,
            if(imprecise, NULL, :deviations * nanvl(nullif(std_amount, 0), NULL)) AS reach,
            greatest(min_amount, mean_amount - reach) AS low,
            least(max_amount, mean_amount + reach) AS high,
            low > min_amount OR high < max_amount AS removes
        FROM {measured}
    )
    SELECT
        month, row_count, rounds + int(removes) AS rounds, low, high,
        mean_amount AS centre, removes OR imprecise AS moving
    FROM judged
"""


def monthly_normal_range(
    df: DataFrame, date_col: str, amount_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Summarize each month's amounts after iteratively removing outliers.

    The retained amounts always form one interval, so the table is aggregated once to distinct
    amounts per month and each iteration only updates two bounds. The bounds take one row per
    calendar month and are the only data kept between iterations or broadcast.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one deviation could remove all amounts of a month")
    spark = df.sparkSession
    counts = count_by_key(df, month_start(date_col), amount_col).toDF(
        "month", "amount", "copies"
    )
    amounts = materialize(counts.sortWithinPartitions("month")).dropna()
    bounds = amounts.groupBy("month").agg(
        F.sum("copies").alias("row_count"),
        lit(0).alias("rounds"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        avg("amount").alias("centre"),
    )
    sql_params = {
        "off_centre": _RECENTRE_THRESHOLD,
        "last_digit": sys.float_info.epsilon,
        "deviations": num_stddevs * _ROUNDING_TOLERANCE_FACTOR,
    }
    active_amounts, converged = amounts, []
    while True:
        stats = spark.sql(_COMPUTE_STATS_SQL, amounts=active_amounts, bounds=bounds)
        state = spark.sql(_TIGHTEN_BOUNDS_SQL, sql_params, measured=stats).toArrow()
        is_active = state["moving"].fill_null(False)
        converged.append(state.filter(pc.invert(is_active)))
        if not len(active_bounds := state.filter(is_active)):
            bounds = spark.createDataFrame(pa.concat_tables(converged).combine_chunks())
            return spark.sql(_COMPUTE_STATS_SQL, amounts=amounts, bounds=bounds).drop(
                "centre"
            )
        bounds = spark.createDataFrame(active_bounds)
        months = ", ".join(
            f"DATE '{month}'" for month in active_bounds["month"].to_pylist()
        )
        active_amounts = amounts.filter(f"month IN ({months})")
