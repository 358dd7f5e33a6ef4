-- Products by falling sales, classed by the share that those before them hold.
WITH sold AS (
    SELECT product_id,
        sum(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DECIMAL(18, 2))) AS sales
    FROM order_items
    WHERE product_id IS NOT NULL AND price >= 0.01 AND price < 1e9
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(sales) OVER best AS through, sum(sales) OVER () AS total
    FROM sold
    WINDOW best AS (ORDER BY sales DESC, product_id)
)
SELECT
    product_id, CAST(sales AS DECIMAL(28, 2)) AS sales, position,
    CAST(through AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
    CASE WHEN (through - sales) * 100 < total * 80 THEN 'A'
         WHEN (through - sales) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
