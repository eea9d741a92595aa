SELECT
    customer_id,
    count(*) AS orphan_rows,
    round(sum(amount::DECIMAL(38, 8)), 2)::DOUBLE AS total_amount,
    min(received_on) AS first_received_on,
    max(received_on) AS last_received_on
FROM $orphan_records
GROUP BY customer_id
