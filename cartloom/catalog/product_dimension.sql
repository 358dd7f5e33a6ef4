-- One row per product of either table, with its category cleaned and translated.
WITH listed AS (
    SELECT product_id, count(*) AS listings,
        max(nullif(lower(trim(product_category_name, ' ')), '')) AS product_category_name,
        max(product_weight_g) FILTER (product_weight_g > 0) AS product_weight_g
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id
),
sold AS (
    SELECT product_id, count(*) AS units, count(DISTINCT seller_id) AS sellers, sum(price) AS sales
    FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    product_id,
    product_category_name,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english,
    product_weight_g,
    coalesce(listings, 0) AS listings,
    coalesce(units, 0) AS units,
    coalesce(sellers, 0) AS sellers,
    sales
FROM listed FULL JOIN sold USING (product_id) LEFT JOIN category_translation USING (product_category_name)
