-- Orders that reach each step in sequence, and the mean hours of each step.
WITH times AS (
    SELECT max(order_purchase_timestamp) AS bought_at,
        (epoch_us(max(order_approved_at)) - epoch_us(max(order_purchase_timestamp))) / 3600e6 AS to_approve,
        (epoch_us(max(order_delivered_carrier_date)) - epoch_us(max(order_approved_at))) / 3600e6 AS to_ship,
        (epoch_us(max(order_delivered_customer_date)) - epoch_us(max(order_delivered_carrier_date))) / 3600e6
            AS to_deliver
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT
    CAST(date_trunc('month', bought_at) AS DATE) AS purchase_month,
    count(*) AS placed,
    count(*) FILTER (to_approve >= 0) AS approved,
    count(*) FILTER (to_approve >= 0 AND to_ship >= 0) AS shipped,
    count(*) FILTER (to_approve >= 0 AND to_ship >= 0 AND to_deliver >= 0) AS delivered,
    avg(to_approve) FILTER (to_approve >= 0) AS hours_to_approve,
    avg(to_ship) FILTER (to_approve >= 0 AND to_ship >= 0) AS hours_to_ship,
    avg(to_deliver) FILTER (to_approve >= 0 AND to_ship >= 0 AND to_deliver >= 0) AS hours_to_deliver
FROM times
WHERE bought_at IS NOT NULL
GROUP BY purchase_month
