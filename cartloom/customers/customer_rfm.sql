-- Quintile scores from the number of people who are strictly worse.
WITH purchases AS (
    SELECT c.customer_unique_id, o.order_id, max(o.order_purchase_timestamp) AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_id IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
    GROUP BY ALL
),
amounts AS (
    SELECT order_id,
        sum(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DECIMAL(18, 2))) AS amount
    FROM order_items WHERE price > 0 AND price < 1e9 GROUP BY ALL
),
people AS (
    SELECT customer_unique_id,
        CAST(DATE '2018-08-29' - CAST(max(bought_at) AS DATE) AS INTEGER) AS recency_days,
        count(*) AS frequency,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS monetary
    FROM purchases LEFT JOIN amounts USING (order_id)
    WHERE CAST(bought_at AS DATE) <= DATE '2018-08-29'
    GROUP BY customer_unique_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM people
