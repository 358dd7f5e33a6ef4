-- The records that are unclosed, have the wrong number of fields or hold an unreadable value.
WITH declared AS (
    SELECT dataset, list(column_name ORDER BY ordinal_position) AS names,
        list(data_type ORDER BY ordinal_position) AS types
    FROM (VALUES
        ('orders', 'shop_orders'), ('order_items', 'order_items'), ('customers', 'shop_customers'),
        ('products', 'products'), ('order_reviews', 'order_reviews')
    ) known(dataset, table_name)
    JOIN information_schema.columns USING (table_name)
    GROUP BY dataset
),
lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1
),
counted AS (
    SELECT *,
        coalesce(sum(length(text) - length(replace(text, '"', ''))) OVER (
            PARTITION BY dataset, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) & 1 = 0 AS starts_record
    FROM lines
),
numbered AS (
    SELECT *, count(*) FILTER (starts_record) OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS record_no
    FROM counted
),
records AS (
    SELECT dataset, file_name, min(line_no) AS line_no, string_agg(text, chr(10) ORDER BY line_no) AS text
    FROM numbered GROUP BY dataset, file_name, record_no
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM records WHERE text <> ''
),
cells AS (
    SELECT file_name, line_no, unnest(fields) AS value, unnest(names) AS name, unnest(types) AS type,
        generate_subscripts(names, 1) AS position
    FROM split JOIN declared USING (dataset)
    WHERE len(fields) = len(names)
),
unreadable AS (
    SELECT file_name, line_no, arg_min(name, position) AS bad_column
    FROM cells
    WHERE value IS NOT NULL AND NOT CASE type
        WHEN 'VARCHAR' THEN true
        WHEN 'INTEGER' THEN regexp_full_match(value, '-?\d+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
        ELSE regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND coalesce(year(TRY_CAST(value AS TIMESTAMP)) >= 1, false)
    END
    GROUP BY ALL
),
verdicts AS (
    SELECT file_name, line_no, dataset,
        CASE WHEN (length(text) - length(replace(text, '"', ''))) & 1 = 1 THEN 'open_quote'
             WHEN len(fields) <> len(names) THEN 'field_count'
             WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
        bad_column
    FROM split JOIN declared USING (dataset) LEFT JOIN unreadable USING (file_name, line_no)
)
SELECT * REPLACE (CASE WHEN reason = 'bad_value' THEN bad_column END AS bad_column)
FROM verdicts
WHERE reason IS NOT NULL
