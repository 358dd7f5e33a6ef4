-- Sales, late hand-overs and order scores per seller.
WITH handovers AS (
    SELECT order_id, max(order_delivered_carrier_date) AS handed_over_at FROM shop_orders GROUP BY ALL
),
scores AS (
    SELECT order_id, avg(review_score) AS score FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
),
service AS (
    SELECT seller_id, avg(CAST(handed_over_at > due_at AS INTEGER)) AS late_dispatch_rate,
        count(score) AS reviewed_orders, avg(score) AS avg_review_score
    FROM (SELECT seller_id, order_id, max(shipping_limit_date) AS due_at FROM order_items GROUP BY ALL)
    LEFT JOIN handovers USING (order_id)
    LEFT JOIN scores USING (order_id)
    GROUP BY ALL
),
volume AS (
    SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS order_count,
        sum(price) AS sales, sum(freight_value) AS freight
    FROM order_items GROUP BY ALL
)
SELECT * FROM volume JOIN service USING (seller_id)
