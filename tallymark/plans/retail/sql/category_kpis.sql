SELECT
    category,
    count(*) AS row_count,
    sum(sales)::DECIMAL(20, 2) AS total_sales,
    sum(profit)::DECIMAL(20, 2) AS total_profit,
    round((100 * total_profit / nullif(total_sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM store_lines
GROUP BY category
