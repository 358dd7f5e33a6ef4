-- Frequent sets of categories, each grown from a frequent set by one greater category.
WITH RECURSIVE listed AS (
    SELECT product_id, max(product_category_name) AS category FROM products GROUP BY ALL
),
baskets AS (
    SELECT DISTINCT order_id, category FROM order_items JOIN listed USING (product_id)
    WHERE order_id IS NOT NULL AND category IS NOT NULL
),
total AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
),
frequent(categories, order_ids) AS (
    SELECT [category], list(order_id) FROM baskets
    GROUP BY category
    HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT n FROM total)
    UNION ALL
    SELECT list_append(categories, category), list(order_id)
    FROM (SELECT categories, unnest(order_ids) AS order_id FROM frequent) JOIN baskets USING (order_id)
    WHERE category > categories[-1]
    GROUP BY categories, category
    HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT n FROM total)
)
SELECT
    categories, CAST(len(categories) AS INTEGER) AS set_size, len(order_ids) AS order_count,
    len(order_ids) / (SELECT n FROM total) AS support
FROM frequent
