-- Per order and seller, the seller's ratings answered strictly before the purchase.
WITH placed AS (
    SELECT order_id, max(order_purchase_timestamp) AS bought_at FROM shop_orders GROUP BY ALL
),
sellers AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
),
ratings AS (
    SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp, seller_id
    FROM order_reviews JOIN sellers USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT
    s.order_id, s.seller_id, p.bought_at AS purchased_at,
    count(r.review_score) AS rating_count, avg(r.review_score) AS avg_score
FROM sellers s
JOIN placed p USING (order_id)
LEFT JOIN ratings r ON r.seller_id = s.seller_id AND r.review_answer_timestamp < p.bought_at
WHERE p.bought_at IS NOT NULL
GROUP BY ALL
