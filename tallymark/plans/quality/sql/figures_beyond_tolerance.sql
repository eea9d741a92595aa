SELECT
    figure,
    count(difference) AS days_compared,
    count(*) FILTER (difference > 0.02) AS days_beyond
FROM $figure_differences
GROUP BY figure
