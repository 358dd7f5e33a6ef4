-- Each item row with each row of its order.
SELECT i.*, o.customer_id, o.order_status
FROM order_items i JOIN shop_orders o USING (order_id)
