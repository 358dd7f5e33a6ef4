-- The sales mart rebuilt whole from the orders after all changes.
WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted) FROM newest WHERE NOT is_deleted
)
SELECT
    order_id, product_id, seller_id, customer_id, order_status,
    sum(price) AS total_sales, sum(freight_value) AS total_freight,
    avg(price) AS avg_sales, avg(freight_value) AS avg_freight
FROM order_items JOIN current_orders USING (order_id)
GROUP BY ALL
