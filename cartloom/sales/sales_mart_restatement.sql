-- The mart's pairs of changed orders before (out) and after (in) the change log is applied, per status.
WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
moves AS (
    SELECT order_id, order_status, false AS is_in FROM shop_orders SEMI JOIN newest USING (order_id)
    UNION ALL
    SELECT order_id, order_status, true FROM newest WHERE NOT is_deleted
)
SELECT
    order_status,
    count(DISTINCT order_id) FILTER (NOT is_in) AS orders_out,
    count(DISTINCT order_id) FILTER (is_in) AS orders_in,
    coalesce(sum(price) FILTER (NOT is_in), 0) AS sales_out,
    coalesce(sum(price) FILTER (is_in), 0) AS sales_in
FROM moves JOIN order_items USING (order_id)
GROUP BY order_status
