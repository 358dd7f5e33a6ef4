-- The Kaplan-Meier curve of the days from a first to a second purchase date.
WITH purchase_times AS (
    SELECT c.customer_unique_id, c.customer_state, o.order_id, o.order_purchase_timestamp AS bought_at
    FROM shop_orders o JOIN shop_customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
people AS (
    SELECT list_sort(list(DISTINCT CAST(bought_at AS DATE))) AS dates
    FROM purchase_times WHERE CAST(bought_at AS DATE) <= DATE '2018-08-29' GROUP BY customer_unique_id
),
durations AS (
    SELECT CAST(coalesce(dates[2], DATE '2018-08-29') - dates[1] AS INTEGER) AS days,
        count(*) FILTER (len(dates) > 1) AS returned, count(*) FILTER (len(dates) = 1) AS censored
    FROM people GROUP BY ALL
),
risks AS (
    SELECT days, CAST(sum(returned + censored) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, returned, censored
    FROM durations
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days) AS survival FROM risks
