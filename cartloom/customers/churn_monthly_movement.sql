-- Everyone who has bought by a month's end, by their activity then and a month before.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('month', min(bought_at)), date_trunc('month', max(bought_at)), INTERVAL 1 MONTH
    )) AS DATE) AS month
    FROM purchase_times
),
known AS (
    SELECT month, customer_unique_id,
        min(bought_at) >= month AS is_new,
        bool_or(last_day(month) - CAST(bought_at AS DATE) <= 30) AS active,
        bool_or(month - 1 - CAST(bought_at AS DATE) BETWEEN 0 AND 30) AS was_active
    FROM calendar JOIN purchase_times ON CAST(bought_at AS DATE) <= last_day(month)
    GROUP BY month, customer_unique_id
)
SELECT
    last_day(month) AS month_end,
    count(*) FILTER (is_new) AS new_people,
    count(*) FILTER (NOT is_new AND active AND was_active) AS retained,
    count(*) FILTER (NOT is_new AND active AND NOT was_active) AS reactivated,
    count(*) FILTER (NOT is_new AND NOT active AND was_active) AS newly_churned,
    count(*) FILTER (NOT is_new AND NOT active AND NOT was_active) AS still_churned
FROM known
GROUP BY month
