-- The churn rule applied on every day to the purchases known by then.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(
        CAST(min(bought_at) AS DATE), CAST(max(bought_at) AS DATE), INTERVAL 1 DAY
    )) AS DATE) AS as_of_date
    FROM purchase_times
),
known AS (
    SELECT as_of_date, customer_unique_id, min(as_of_date - CAST(bought_at AS DATE)) AS quiet_days
    FROM calendar JOIN purchase_times ON CAST(bought_at AS DATE) <= as_of_date
    GROUP BY ALL
)
SELECT
    as_of_date, count(*) FILTER (quiet_days <= 30) AS retained, count(*) FILTER (quiet_days > 30) AS churned,
    churned / count(*) AS churn_rate
FROM known
GROUP BY as_of_date
