-- Churn per state of the latest purchase, under five lookbacks.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
latest AS (
    SELECT * FROM purchase_times
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY bought_at DESC, customer_state DESC NULLS LAST
    ) = 1
)
SELECT
    customer_state, lookback_days, count(*) AS people,
    count(*) FILTER (bought_at < DATE '2018-08-29' - lookback_days) AS churned,
    churned / people AS churn_rate
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS lookback_days FROM latest)
GROUP BY customer_state, lookback_days
