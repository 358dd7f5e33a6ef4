-- Items priced above four times or below a quarter of their product's median.
WITH priced AS (
    SELECT * FROM order_items WHERE isfinite(price)
),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT
    order_id, order_item_id, product_id, seller_id, price, median_price,
    CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND (price > 4 * median_price OR price < median_price / 4)
