-- Standing review scores per category and month of their answer, with the change since the month before.
WITH standing AS (
    SELECT order_id, review_score, CAST(date_trunc('month', review_answer_timestamp) AS DATE) AS review_month
    FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5 AND review_answer_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, review_id ORDER BY review_answer_timestamp DESC, review_score) = 1
),
reached AS (
    SELECT DISTINCT order_id, product_category_name FROM order_items JOIN products USING (product_id)
),
months AS (
    SELECT product_category_name, review_month,
        count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_count, avg(review_score) AS avg_score
    FROM standing JOIN reached USING (order_id)
    GROUP BY ALL
)
SELECT m.*, m.avg_score - earlier.avg_score AS change
FROM months m
LEFT JOIN months earlier
    ON earlier.product_category_name IS NOT DISTINCT FROM m.product_category_name
    AND earlier.review_month + INTERVAL 1 MONTH = m.review_month
