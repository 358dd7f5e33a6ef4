-- The first ten rows of the sales mart by its key.
SELECT
    order_id, product_id, seller_id, customer_id, order_status,
    sum(price) AS total_sales, sum(freight_value) AS total_freight,
    avg(price) AS avg_sales, avg(freight_value) AS avg_freight
FROM order_items JOIN shop_orders USING (order_id)
GROUP BY ALL
ORDER BY order_id, product_id NULLS FIRST, seller_id NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST
LIMIT 10
