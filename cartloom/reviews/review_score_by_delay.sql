-- Ratings of delivered orders by the days between promise and delivery.
WITH ratings AS (
    SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
delays AS (
    SELECT order_id,
        CAST(max(order_delivered_customer_date) AS DATE) - CAST(max(order_estimated_delivery_date) AS DATE) AS days
    FROM shop_orders WHERE order_status = 'delivered' GROUP BY order_id
)
SELECT
    CAST(days AS INTEGER) AS days_late, count(DISTINCT order_id) AS order_count, count(*) AS rating_count,
    avg(review_score) AS avg_score, avg(CAST(review_score <= 2 AS INTEGER)) AS low_share
FROM delays JOIN ratings USING (order_id)
GROUP BY ALL
