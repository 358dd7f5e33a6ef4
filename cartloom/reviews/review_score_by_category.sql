-- The mean score per category, each review counting once per category of its order.
WITH reviews AS (
    SELECT order_id, review_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL
),
reached AS (
    SELECT DISTINCT order_id, product_category_name FROM order_items JOIN products USING (product_id)
)
SELECT product_category_name, avg(score) AS avg_review_score, count(score) AS review_count
FROM reviews JOIN reached USING (order_id)
GROUP BY ALL
