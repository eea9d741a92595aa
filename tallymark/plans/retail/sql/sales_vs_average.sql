-- Works in cents times the number of lines, where nothing has to be divided.
SELECT
    order_id,
    customer_id,
    sales,
    (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(20, 2) AS avg_order_sales,
    (sign(excess) * ((2 * abs(excess) + n) // (2 * n)) * 0.01)::DECIMAL(20, 2) AS diff_from_avg
FROM (
    SELECT
        *,
        nullif(count(sales) OVER (), 0) AS n,
        (100 * sum(sales) OVER ())::BIGINT AS cents,
        (100 * sales)::BIGINT * n - cents AS excess
    FROM $order_lines
)
