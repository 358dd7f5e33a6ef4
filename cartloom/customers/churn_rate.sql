-- Churned and retained people, and their shares of all buyers.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
buyers AS (
    SELECT customer_unique_id, max(bought_at) AS last_purchase_date FROM purchase_times GROUP BY ALL
)
SELECT
    status,
    count(customer_unique_id) AS customer_count,
    count(customer_unique_id) / (SELECT nullif(count(*), 0) FROM buyers) AS rate
FROM (VALUES ('churned'), ('retained')) statuses(status)
LEFT JOIN buyers ON (status = 'churned') = (last_purchase_date < TIMESTAMP '2018-07-30')
GROUP BY status
