-- Row count and control total of each mart, built from the raw extracts.
WITH lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1
),
counted AS (
    SELECT *,
        coalesce(sum(length(text) - length(replace(text, '"', ''))) OVER (
            PARTITION BY dataset, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) & 1 = 0 AS starts_record
    FROM lines
),
numbered AS (
    SELECT *, count(*) FILTER (starts_record) OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS record_no
    FROM counted
),
records AS (
    SELECT dataset, file_name, min(line_no) AS line_no, string_agg(text, chr(10) ORDER BY line_no) AS text
    FROM numbered GROUP BY dataset, file_name, record_no
),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] AS fields
    FROM records WHERE trim(text, ' ') <> ''
),
placed AS (
    SELECT
        fields[1] AS order_id,
        fields[2] AS customer_id,
        fields[3] AS order_status,
        TRY_CAST(fields[4] AS TIMESTAMP) AS order_purchase_timestamp
    FROM split WHERE dataset = 'orders'
),
items AS (
    SELECT
        fields[1] AS order_id,
        fields[3] AS product_id,
        fields[4] AS seller_id,
        TRY_CAST(fields[6] AS DOUBLE) AS price
    FROM split WHERE dataset = 'order_items'
),
customers AS (
    SELECT
        fields[1] AS customer_id,
        fields[2] AS customer_unique_id
    FROM split WHERE dataset = 'customers'
),
listings AS (
    SELECT
        fields[1] AS product_id,
        fields[2] AS product_category_name
    FROM split WHERE dataset = 'products'
),
reviews AS (
    SELECT
        fields[1] AS review_id,
        fields[2] AS order_id,
        TRY_CAST(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS review_score
    FROM split WHERE dataset = 'order_reviews'
),
churned_people AS (
    SELECT customer_unique_id, true AS has_churned
    FROM placed JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_unique_id
    HAVING max(order_purchase_timestamp) < TIMESTAMP '2018-07-30'
)
SELECT 'sales' AS mart, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM (
    SELECT sum(price) AS amount FROM items JOIN placed USING (order_id)
    GROUP BY order_id, product_id, seller_id, customer_id, order_status
)
UNION ALL
SELECT 'review', count(*), coalesce(sum(score), 0)
FROM (
    SELECT avg(review_score) AS score FROM items JOIN reviews USING (order_id) JOIN listings USING (product_id)
    GROUP BY order_id, seller_id, product_id, review_id, product_category_name
)
UNION ALL
SELECT 'churn', count(DISTINCT has_churned IS NULL), count(has_churned)
FROM customers LEFT JOIN churned_people USING (customer_unique_id)
