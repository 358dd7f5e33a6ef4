-- Pairs of products in at least two common baskets.
WITH baskets AS (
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
)
SELECT *,
    shared_orders / orders_a AS confidence_a_to_b,
    shared_orders / orders_b AS confidence_b_to_a,
    shared_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
