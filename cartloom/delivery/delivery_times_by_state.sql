-- Delivery days and late share per state and purchase month.
WITH states AS (
    SELECT customer_id, max(customer_state) AS customer_state FROM shop_customers GROUP BY ALL
),
delivered AS (
    SELECT order_id, max(customer_id) AS customer_id, max(order_purchase_timestamp) AS bought_at,
        max(order_delivered_customer_date) AS arrived_at, max(order_estimated_delivery_date) AS promised_at
    FROM shop_orders WHERE order_status = 'delivered' AND order_id IS NOT NULL GROUP BY ALL
),
durations AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(bought_at)) / 86400e6 AS days
    FROM delivered LEFT JOIN states USING (customer_id)
    WHERE arrived_at >= bought_at
)
SELECT
    customer_state, CAST(date_trunc('month', bought_at) AS DATE) AS purchase_month,
    count(*) AS order_count, avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    avg(CAST(CAST(arrived_at AS DATE) > CAST(promised_at AS DATE) AS INTEGER)) AS late_rate
FROM durations
GROUP BY customer_state, purchase_month
