-- Units, sales and freight per category and calendar day, with moving and running sales.
WITH categories AS (
    SELECT product_id, max(product_category_name) AS product_category_name FROM products GROUP BY ALL
),
placed AS (
    SELECT order_id, max(order_purchase_timestamp) AS bought_at FROM shop_orders GROUP BY ALL
),
daily AS (
    SELECT product_category_name, CAST(bought_at AS DATE) AS day,
        count(*) AS units, sum(price) AS sales, sum(freight_value) AS freight
    FROM order_items JOIN placed USING (order_id) LEFT JOIN categories USING (product_id)
    WHERE bought_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT product_category_name,
        CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily)) AS DATE) AS day
    FROM (SELECT DISTINCT product_category_name FROM daily)
),
filled AS (
    SELECT g.*, coalesce(units, 0) AS units, coalesce(sales, 0) AS sales, coalesce(freight, 0) AS freight
    FROM grid g
    LEFT JOIN daily d ON g.day = d.day AND g.product_category_name IS NOT DISTINCT FROM d.product_category_name
)
SELECT *,
    sum(sales) OVER (PARTITION BY product_category_name ORDER BY day ROWS 6 PRECEDING) AS sales_7d,
    sum(sales) OVER (PARTITION BY product_category_name ORDER BY day) AS sales_to_date
FROM filled
