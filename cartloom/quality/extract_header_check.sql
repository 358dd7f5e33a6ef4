-- Each file's header against the columns of its dataset's table.
WITH declared AS (
    SELECT dataset, list(column_name ORDER BY ordinal_position) AS names
    FROM (VALUES
        ('orders', 'shop_orders'), ('order_items', 'order_items'), ('customers', 'shop_customers'),
        ('products', 'products'), ('order_reviews', 'order_reviews')
    ) known(dataset, table_name)
    JOIN information_schema.columns USING (table_name)
    GROUP BY dataset
),
files AS (
    SELECT dataset, file_name, count(*) FILTER (line_no <> 1) AS data_lines,
        translate(max(line_text) FILTER (line_no = 1), chr(65279) || chr(13) || '"', '') AS header
    FROM extract_lines GROUP BY dataset, file_name
),
compared AS (
    SELECT *, coalesce(names, []) AS expected,
        coalesce([lower(trim(name, ' ')) FOR name IN string_split(header, ',')], []) AS found
    FROM files LEFT JOIN declared USING (dataset)
)
SELECT
    dataset, file_name,
    CASE WHEN found = expected THEN 'ok'
         WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS verdict,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN expected IF NOT list_contains(found, name)]
    )), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        [name FOR name IN found IF NOT list_contains(expected, name)]
    )), ','), '') AS extra_columns,
    data_lines
FROM compared
