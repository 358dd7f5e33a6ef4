-- One typed row per data line, its fields bound by the names in its file's header.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE dataset = 'order_items'
),
headers AS (
    SELECT file_name, [
        lower(trim(name, ' ')) FOR name IN string_split(translate(text, chr(65279) || chr(13) || '"', ''), ',')
    ] AS found
    FROM lines WHERE line_no = 1
),
split AS (
    SELECT
        coalesce(
            found,
            ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']
        ) AS names,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
        ] AS fields
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND trim(text, ' ') <> ''
)
SELECT
    fields[list_position(names, 'order_id')] AS order_id,
    fields[list_position(names, 'order_item_id')] AS order_item_id,
    fields[list_position(names, 'product_id')] AS product_id,
    fields[list_position(names, 'seller_id')] AS seller_id,
    TRY_CAST(fields[list_position(names, 'shipping_limit_date')] AS TIMESTAMP) AS shipping_limit_date,
    TRY_CAST(fields[list_position(names, 'price')] AS DOUBLE) AS price,
    TRY_CAST(fields[list_position(names, 'freight_value')] AS DOUBLE) AS freight_value
FROM split
