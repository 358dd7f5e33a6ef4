-- Freight per destination state and started kilogram.
WITH states AS (
    SELECT customer_id, max(customer_state) AS customer_state FROM shop_customers GROUP BY ALL
),
placed AS (
    SELECT order_id, max(customer_id) AS customer_id FROM shop_orders GROUP BY ALL
),
weights AS (
    SELECT product_id, max(product_weight_g) AS grams FROM products GROUP BY ALL
)
SELECT
    customer_state,
    CASE WHEN grams > 0 THEN CAST(ceil(grams / 1000) AS INTEGER) END AS weight_kg,
    count(*) AS units,
    count(*) FILTER (freight_value = 0) AS free_units,
    avg(freight_value) AS avg_freight,
    sum(freight_value) / sum(price) AS freight_ratio
FROM order_items
LEFT JOIN placed USING (order_id)
LEFT JOIN states USING (customer_id)
LEFT JOIN weights USING (product_id)
WHERE isfinite(price) AND price > 0 AND isfinite(freight_value) AND freight_value >= 0
GROUP BY ALL
