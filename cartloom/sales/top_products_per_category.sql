-- The ten products with the most sales per category and month.
WITH categories AS (
    SELECT product_id, max(product_category_name) AS product_category_name FROM products GROUP BY ALL
),
placed AS (
    SELECT order_id, max(order_purchase_timestamp) AS bought_at FROM shop_orders GROUP BY ALL
),
monthly AS (
    SELECT product_category_name, CAST(date_trunc('month', bought_at) AS DATE) AS purchase_month, product_id,
        count(*) AS units,
        sum(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DECIMAL(18, 2))) AS sales
    FROM order_items JOIN placed USING (order_id) LEFT JOIN categories USING (product_id)
    WHERE product_id IS NOT NULL AND price > 0 AND price < 1e9 AND bought_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_category_name, purchase_month,
    CAST(row_number() OVER (
        PARTITION BY product_category_name, purchase_month ORDER BY sales DESC, product_id
    ) AS INTEGER) AS position,
    product_id, units, CAST(sales AS DECIMAL(28, 2)) AS sales
FROM monthly
QUALIFY position <= 10
