-- Customer rows that have a person, per flag.
WITH last_purchases AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_date
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
    GROUP BY ALL
)
SELECT
    CASE WHEN last_purchase_date < TIMESTAMP '2018-07-30' THEN 1 ELSE 0 END AS churned,
    count(c.customer_unique_id) AS customer_count
FROM shop_customers c LEFT JOIN last_purchases USING (customer_unique_id)
GROUP BY ALL
