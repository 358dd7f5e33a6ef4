-- The number of rows of each order that break each rule.
WITH broken AS (
    SELECT order_id, unnest([
        CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
        CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'carrier_before_approval' END,
        CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_carrier' END,
        CASE WHEN CAST(order_estimated_delivery_date AS DATE) < CAST(order_purchase_timestamp AS DATE)
            THEN 'estimate_before_purchase' END,
        CASE WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END,
        CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
            THEN 'delivered_without_date' END,
        CASE WHEN order_status IS NULL OR order_status NOT IN (
            'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'
        ) THEN 'unknown_status' END
    ]) AS rule
    FROM shop_orders
)
SELECT order_id, rule, count(*) AS row_count FROM broken WHERE rule IS NOT NULL GROUP BY ALL
