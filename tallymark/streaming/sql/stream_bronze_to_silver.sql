SELECT
    received_on,
    count(*) AS row_count,
    count(*) FILTER (amount IS NULL) AS missing_amount_rows,
    count(*) FILTER (transaction_date IS NULL) AS undated_rows,
    round(sum(amount::DECIMAL(38, 8)), 2)::DOUBLE AS total_amount,
    min(transaction_date) AS oldest_transaction_date
FROM $clean_billing
GROUP BY received_on
