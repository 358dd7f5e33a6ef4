-- Orders placed on each day, and open or overdue at its end.
WITH dated AS (
    SELECT CAST(max(order_purchase_timestamp) AS DATE) AS bought,
        CAST(max(order_delivered_customer_date) AS DATE) AS arrived,
        CAST(max(order_estimated_delivery_date) AS DATE) AS promised
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING bought IS NOT NULL AND count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
)
SELECT
    day,
    count(*) FILTER (bought = day) AS placed_orders,
    count(*) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
    count(*) FILTER ((arrived IS NULL OR arrived > day) AND promised <= day) AS overdue_orders
FROM calendar JOIN dated ON bought <= day
GROUP BY day
