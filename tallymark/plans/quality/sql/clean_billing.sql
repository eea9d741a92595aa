SELECT transaction_id, customer_id, number AS amount, day AS transaction_date, status, received_on
FROM (SELECT *, amount AS number_text, transaction_date AS date_text FROM billing_transactions),
    LATERAL $number_of_text,
    LATERAL $date_of_text
