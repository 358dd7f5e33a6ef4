-- The orders, unchanged by their trip through the warehouse.
SELECT * FROM shop_orders
