-- One row per person with their order history and latest address.
WITH history AS (
    SELECT customer_unique_id, count(DISTINCT customer_id) AS record_count, count(DISTINCT order_id) AS order_count,
        min(order_purchase_timestamp) AS first_order_at, max(order_purchase_timestamp) AS last_order_at
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
),
last_used AS (
    SELECT customer_id, max(order_purchase_timestamp) AS used_at FROM shop_orders GROUP BY ALL
),
addresses AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM shop_customers LEFT JOIN last_used USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY used_at DESC NULLS LAST, customer_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
            customer_city DESC NULLS LAST, customer_state DESC NULLS LAST
    ) = 1
)
SELECT * FROM history JOIN addresses USING (customer_unique_id)
