-- Item rows and money by the number of order rows that each item meets.
WITH matched AS (
    SELECT i.*, (SELECT count(*) FROM shop_orders o WHERE o.order_id = i.order_id) AS copies FROM order_items i
),
classified AS (
    SELECT *,
        CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN copies = 0 THEN 'unknown_order'
             WHEN copies = 1 THEN 'once' ELSE 'multiplied' END AS outcome
    FROM matched
)
SELECT
    outcome,
    count(copies) AS item_rows,
    coalesce(sum(price), 0) AS source_sales,
    coalesce(sum(price * copies) FILTER (copies > 0), 0) AS mart_sales,
    coalesce(sum(freight_value), 0) AS source_freight,
    coalesce(sum(freight_value * copies) FILTER (copies > 0), 0) AS mart_freight
FROM (VALUES ('no_order_id'), ('unknown_order'), ('once'), ('multiplied')) outcomes(outcome)
LEFT JOIN classified USING (outcome)
GROUP BY ALL
