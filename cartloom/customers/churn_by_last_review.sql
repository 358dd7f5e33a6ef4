-- Churn of earlier buyers by the last score they gave before the cutoff.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
buyers AS (
    SELECT customer_unique_id, max(bought_at) < TIMESTAMP '2018-07-30' AS has_churned
    FROM purchase_times GROUP BY customer_unique_id HAVING min(bought_at) < TIMESTAMP '2018-07-30'
),
last_scores AS (
    SELECT customer_unique_id, first(review_score ORDER BY review_answer_timestamp DESC, review_score) AS last_score
    FROM purchase_times JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 AND review_answer_timestamp < TIMESTAMP '2018-07-30'
    GROUP BY ALL
)
SELECT last_score, count(*) AS people, count(*) FILTER (has_churned) AS churned, churned / people AS churn_rate
FROM buyers LEFT JOIN last_scores USING (customer_unique_id)
GROUP BY last_score
