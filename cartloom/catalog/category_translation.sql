-- Every product row with its English category, or else its own.
SELECT
    p.product_id, p.product_category_name,
    coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
    t.product_category_name IS NOT NULL AS translated
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
