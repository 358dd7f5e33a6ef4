-- One typed row per data line, its fields bound by position.
WITH lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1 AND dataset = 'products'
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM lines WHERE trim(text, ' ') <> ''
)
SELECT
    fields[1] AS product_id,
    fields[2] AS product_category_name,
    TRY_CAST(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS product_name_lenght,
    TRY_CAST(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS INTEGER) AS product_description_lenght,
    TRY_CAST(regexp_extract(fields[5], '^[+-]?[0-9]+$') AS INTEGER) AS product_photos_qty,
    TRY_CAST(regexp_extract(fields[6], '^[+-]?[0-9]+$') AS INTEGER) AS product_weight_g,
    TRY_CAST(regexp_extract(fields[7], '^[+-]?[0-9]+$') AS INTEGER) AS product_length_cm,
    TRY_CAST(regexp_extract(fields[8], '^[+-]?[0-9]+$') AS INTEGER) AS product_height_cm,
    TRY_CAST(regexp_extract(fields[9], '^[+-]?[0-9]+$') AS INTEGER) AS product_width_cm
FROM split
