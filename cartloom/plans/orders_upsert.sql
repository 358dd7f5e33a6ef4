-- The orders, with each changed one replaced by its newest change unless that deletes it.
WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_orders AS (
    SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted) FROM newest WHERE NOT is_deleted
)
SELECT * FROM current_orders
