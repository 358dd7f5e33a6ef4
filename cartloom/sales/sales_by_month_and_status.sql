-- Units and money per month and status, each order counting once as its furthest row has it.
WITH furthest AS (
    SELECT order_id, order_status, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
    FROM shop_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
            order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST
    ) = 1
),
totals AS (
    SELECT purchase_month, order_status,
        count(DISTINCT order_id) AS order_count, count(*) AS units, sum(price) AS sales, sum(freight_value) AS freight
    FROM order_items JOIN furthest USING (order_id)
    GROUP BY ALL
)
SELECT *, sales / nullif(sum(sales) OVER (PARTITION BY purchase_month), 0) AS sales_share FROM totals
