-- Rated products ranked within their category by damped score.
WITH categories AS (
    SELECT product_id, max(product_category_name) AS product_category_name FROM products GROUP BY ALL
),
ratings AS (
    SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
rated AS (
    SELECT product_id, product_category_name, count(*) AS rating_count, avg(review_score) AS avg_score,
        (sum(review_score) + 30) / (count(*) + 10) AS damped_score
    FROM baskets JOIN ratings USING (order_id) LEFT JOIN categories USING (product_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY product_category_name ORDER BY damped_score DESC, rating_count DESC, product_id
    ) AS position
FROM rated
