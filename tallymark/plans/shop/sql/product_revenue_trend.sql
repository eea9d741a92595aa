WITH months AS (
    SELECT
        product,
        date_trunc('month', order_date)::DATE AS month,
        sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM $order_cleaning
    WHERE product IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    p.revenue AS previous_revenue,
    100 * (m.revenue - p.revenue) / nullif(abs(p.revenue), 0) AS change_pct
FROM months m LEFT JOIN months p ON p.product = m.product AND p.month = m.month - INTERVAL 1 MONTH
