-- The latest delivered purchase per person.
SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_date
FROM shop_orders o JOIN shop_customers c USING (customer_id)
WHERE o.order_status = 'delivered'
GROUP BY ALL
