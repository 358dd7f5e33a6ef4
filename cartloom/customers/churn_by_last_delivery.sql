-- Churn of earlier buyers by the started weeks that their last delivery before the cutoff was late.
WITH purchases AS (
    SELECT
        customer_unique_id,
        order_purchase_timestamp AS bought_at,
        order_delivered_customer_date AS arrived_at,
        CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS days_late
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
buyers AS (
    SELECT
        max(bought_at) < TIMESTAMP '2018-07-30' AS has_churned,
        first(CAST(greatest(ceil(days_late / 7), 0) AS INTEGER) ORDER BY arrived_at DESC, days_late DESC)
            FILTER (arrived_at < TIMESTAMP '2018-07-30' AND days_late IS NOT NULL) AS weeks_late
    FROM purchases GROUP BY customer_unique_id HAVING min(bought_at) < TIMESTAMP '2018-07-30'
)
SELECT weeks_late, count(*) AS people, count(*) FILTER (has_churned) AS churned, churned / people AS churn_rate
FROM buyers GROUP BY weeks_late
