-- The sales mart summed up by the month of each order's latest purchase time.
WITH placed AS (
    SELECT order_id, max(order_purchase_timestamp) AS bought_at FROM shop_orders GROUP BY ALL
),
mart AS (
    SELECT order_id, sum(price) AS sales, sum(freight_value) AS freight
    FROM order_items JOIN shop_orders USING (order_id)
    GROUP BY order_id, product_id, seller_id, customer_id, order_status
)
SELECT
    coalesce(strftime(bought_at, '%Y-%m'), 'unknown') AS purchase_month,
    count(*) AS mart_rows, count(DISTINCT order_id) AS order_count,
    sum(sales) AS total_sales, sum(freight) AS total_freight
FROM mart JOIN placed USING (order_id)
GROUP BY ALL
