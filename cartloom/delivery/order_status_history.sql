-- The unbroken runs of each order's state.
WITH moments AS (
    SELECT order_id, changed_at, CASE WHEN is_deleted THEN 'deleted' ELSE order_status END AS state
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM moments
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY row_number() OVER timeline = 1 OR state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT
    order_id, CAST(row_number() OVER timeline AS INTEGER) AS version, state, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to, lead(changed_at) OVER timeline IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at)
