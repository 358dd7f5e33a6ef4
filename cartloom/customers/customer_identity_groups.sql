-- Person ids grouped by chains of shared records, with the churn status of each group.
WITH RECURSIVE last_purchases AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_date
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.customer_unique_id AS one, b.customer_unique_id AS other
    FROM shop_customers a JOIN shop_customers b USING (customer_id)
    WHERE a.customer_unique_id <> b.customer_unique_id
),
reach(customer_unique_id, relative) AS (
    SELECT customer_unique_id, customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT customer_unique_id, other FROM reach JOIN links ON one = relative
),
grouped AS (
    SELECT r.customer_unique_id, min(relative) AS group_id, count(*) AS group_size,
        max(last_purchase_date) AS last_purchase_date
    FROM reach r LEFT JOIN last_purchases p ON p.customer_unique_id = relative
    GROUP BY ALL
)
SELECT *, CASE WHEN last_purchase_date < TIMESTAMP '2018-07-30' THEN 'churned' ELSE 'retained' END AS status
FROM grouped
