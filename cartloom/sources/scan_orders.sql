-- One typed row per data line, its fields bound by position.
WITH lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1 AND dataset = 'orders'
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM lines WHERE trim(text, ' ') <> ''
)
SELECT
    fields[1] AS order_id,
    fields[2] AS customer_id,
    fields[3] AS order_status,
    TRY_CAST(fields[4] AS TIMESTAMP) AS order_purchase_timestamp,
    TRY_CAST(fields[5] AS TIMESTAMP) AS order_approved_at,
    TRY_CAST(fields[6] AS TIMESTAMP) AS order_delivered_carrier_date,
    TRY_CAST(fields[7] AS TIMESTAMP) AS order_delivered_customer_date,
    TRY_CAST(fields[8] AS TIMESTAMP) AS order_estimated_delivery_date
FROM split
