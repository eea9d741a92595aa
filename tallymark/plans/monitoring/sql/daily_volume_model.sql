WITH days AS (
    SELECT *, date - DATE '2000-01-01' AS number, dayofweek(date) AS weekday FROM $calendar_volume
), weekdays AS (
    SELECT
        weekday,
        avg(number) AS mean_number,
        avg(row_count) AS mean_count,
        coalesce(
            sum(regr_sxy(row_count, number)) OVER ()
                / nullif(sum(regr_sxx(row_count, number)) OVER (), 0),
            0
        ) AS slope
    FROM days
    GROUP BY weekday
), fitted AS (
    SELECT date, row_count, mean_count + slope * (number - mean_number) AS expected_rows
    FROM days JOIN weekdays USING (weekday)
)
SELECT
    *,
    abs(row_count - expected_rows)
        > greatest(0.5, 3 * sqrt(avg((row_count - expected_rows) ** 2) OVER ())) AS anomaly_flag
FROM fitted
