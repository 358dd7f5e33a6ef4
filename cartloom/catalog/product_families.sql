-- Products grouped by chains of strong bought-together links.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
counts AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY ALL
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
        ca.orders AS orders_a, cb.orders AS orders_b
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN counts ca ON ca.product_id = a.product_id
    JOIN counts cb ON cb.product_id = b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs WHERE 20 * shared_orders >= orders_a + orders_b - shared_orders
),
reach(product_id, relative) AS (
    SELECT product_id, product_id FROM counts
    UNION
    SELECT product_id, other FROM reach JOIN links ON one = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size, count(other) AS link_count
FROM reach LEFT JOIN links ON one = product_id AND other = relative
GROUP BY ALL
