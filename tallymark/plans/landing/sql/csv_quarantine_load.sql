WITH texts AS (
    SELECT
        file_name,
        line_no::INTEGER AS line_no,
        fields IS NULL AS malformed,
        nullif(fields[list_position(header, 'transaction_id')], '') AS transaction_text,
        nullif(fields[list_position(header, 'customer_id')], '') AS customer_text,
        nullif(fields[list_position(header, 'amount')], '') AS number_text,
        nullif(fields[list_position(header, 'transaction_date')], '') AS date_text,
        nullif(fields[list_position(header, 'status')], '') AS status
    FROM $delivered_records
    WHERE dataset = 'billing'
), typed AS (
    SELECT
        *,
        try_cast(regexp_extract(transaction_text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1)
            AS BIGINT) AS transaction_id,
        try_cast(regexp_extract(customer_text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1)
            AS BIGINT) AS customer_id,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN transaction_text IS NOT NULL AND transaction_id IS NULL
                OR customer_text IS NOT NULL AND customer_id IS NULL
                OR number_text IS NOT NULL AND number IS NULL
                OR date_text IS NOT NULL AND day IS NULL
                THEN 'bad_value'
            ELSE 'loaded'
        END AS outcome
    FROM texts, LATERAL $number_of_text, LATERAL $date_of_text
)
SELECT file_name, line_no, outcome, transaction_id, customer_id, number AS amount,
    day AS transaction_date, status
FROM typed WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, outcome FROM typed WHERE outcome <> 'loaded'
