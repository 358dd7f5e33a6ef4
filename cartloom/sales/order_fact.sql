-- One row per order, from its most advanced row and its distinct item and review rows.
WITH heads AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp
    FROM shop_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
            order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
            order_status DESC NULLS LAST, customer_id DESC NULLS LAST
    ) = 1
),
buyers AS (
    SELECT customer_id, max(customer_unique_id) AS customer_unique_id, max(customer_state) AS customer_state
    FROM shop_customers GROUP BY ALL
),
money AS (
    SELECT order_id, count(*) AS units, count(DISTINCT seller_id) AS seller_count,
        sum(price) AS total_sales, sum(freight_value) AS total_freight
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY ALL
),
opinions AS (
    SELECT order_id, count(DISTINCT review_id) AS review_count, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY ALL
)
SELECT
    heads.*, customer_unique_id, customer_state,
    coalesce(units, 0) AS units, coalesce(seller_count, 0) AS seller_count, total_sales, total_freight,
    coalesce(review_count, 0) AS review_count, avg_review_score
FROM heads
LEFT JOIN buyers USING (customer_id)
LEFT JOIN money USING (order_id)
LEFT JOIN opinions USING (order_id)
