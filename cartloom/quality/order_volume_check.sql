-- Days whose orders are far from the median of the same weekday in the four weeks before.
WITH placed AS (
    SELECT order_id, CAST(max(order_purchase_timestamp) AS DATE) AS day
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM placed
),
daily AS (
    SELECT day, count(order_id) AS order_count FROM calendar LEFT JOIN placed USING (day) GROUP BY day
),
compared AS (
    SELECT d.day, d.order_count, median(earlier.order_count) AS usual_count
    FROM daily d JOIN daily earlier ON d.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY d.day, d.order_count HAVING count(*) = 4
)
SELECT *, CASE WHEN order_count > usual_count THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE (order_count > usual_count * 1.5 OR order_count * 1.5 < usual_count)
  AND abs(order_count - usual_count) > 4 * sqrt(greatest(usual_count, 1))
