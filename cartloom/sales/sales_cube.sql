-- Units, distinct orders, sales and freight for every subset of month, state and category.
WITH categories AS (
    SELECT product_id, max(product_category_name) AS product_category_name FROM products GROUP BY ALL
),
states AS (
    SELECT customer_id, max(customer_state) AS customer_state FROM shop_customers GROUP BY ALL
),
placed AS (
    SELECT order_id, max(customer_id) AS customer_id,
        CAST(date_trunc('month', max(order_purchase_timestamp)) AS DATE) AS purchase_month
    FROM shop_orders GROUP BY order_id
)
SELECT
    CAST(grouping(purchase_month, customer_state, product_category_name) AS INTEGER) AS level,
    purchase_month, customer_state, product_category_name,
    count(*) AS units, count(DISTINCT order_id) AS order_count, sum(price) AS sales, sum(freight_value) AS freight
FROM order_items
JOIN placed USING (order_id)
LEFT JOIN states USING (customer_id)
LEFT JOIN categories USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, product_category_name)
HAVING count(*) > 0
