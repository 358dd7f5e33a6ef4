-- Activity and sales of each monthly cohort in every month since its first.
WITH purchases AS (
    SELECT c.customer_unique_id, o.order_id, max(o.order_purchase_timestamp) AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
    GROUP BY ALL
),
valued AS (
    SELECT customer_unique_id,
        CAST(date_trunc('month', min(bought_at) OVER (PARTITION BY customer_unique_id)) AS DATE) AS cohort_month,
        CAST(date_trunc('month', bought_at) AS DATE) AS month,
        (SELECT sum(price) FROM order_items i WHERE i.order_id = p.order_id) AS amount
    FROM purchases p
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM valued)))) AS step
    FROM (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM valued GROUP BY ALL)
),
cells AS (
    SELECT g.cohort_month, CAST(step AS INTEGER) AS month_offset, cohort_size,
        count(DISTINCT customer_unique_id) AS active_people, coalesce(sum(amount), 0) AS sales
    FROM grid g
    LEFT JOIN valued v ON v.cohort_month = g.cohort_month AND date_diff('month', v.cohort_month, v.month) = step
    GROUP BY ALL
)
SELECT
    cohort_month, month_offset, cohort_size, active_people, active_people / cohort_size AS retention, sales,
    sum(sales) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS value_per_person
FROM cells
