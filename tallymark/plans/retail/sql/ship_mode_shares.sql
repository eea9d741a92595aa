SELECT
    ship_mode,
    sum(sales)::DECIMAL(20, 2) AS total_sales,
    round((100 * total_sales / nullif(sum(total_sales) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS share_pct
FROM $order_lines
GROUP BY ship_mode
