-- Each delivered order row with each customer row of its record.
SELECT customer_id, o.* EXCLUDE (customer_id), c.* EXCLUDE (customer_id)
FROM shop_orders o JOIN shop_customers c USING (customer_id)
WHERE o.order_status = 'delivered'
