-- One typed row per data line, its fields bound by position.
WITH lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1 AND dataset = 'customers'
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM lines WHERE trim(text, ' ') <> ''
)
SELECT
    fields[1] AS customer_id,
    fields[2] AS customer_unique_id,
    fields[3] AS customer_zip_code_prefix,
    fields[4] AS customer_city,
    fields[5] AS customer_state
FROM split
