-- Failures of each key and link check, beside the size of the checked table.
WITH checks(table_name, check_name, failures, table_rows) AS (
    SELECT 'shop_orders', 'null_key', count(*) FILTER (order_id IS NULL), count(*)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM shop_orders t
    UNION ALL
    SELECT 'shop_orders', 'conflicting_key', count(*), (SELECT count(*) FROM shop_orders)
    FROM (
        SELECT 1 FROM shop_orders t WHERE NOT (order_id IS NULL)
        GROUP BY order_id HAVING count(DISTINCT t) > 1
    )
    UNION ALL
    SELECT 'order_items', 'null_key', count(*) FILTER (order_id IS NULL OR order_item_id IS NULL), count(*)
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM order_items t
    UNION ALL
    SELECT 'order_items', 'conflicting_key', count(*), (SELECT count(*) FROM order_items)
    FROM (
        SELECT 1 FROM order_items t WHERE NOT (order_id IS NULL OR order_item_id IS NULL)
        GROUP BY order_id, order_item_id HAVING count(DISTINCT t) > 1
    )
    UNION ALL
    SELECT 'shop_customers', 'null_key', count(*) FILTER (customer_id IS NULL), count(*)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM shop_customers t
    UNION ALL
    SELECT 'shop_customers', 'conflicting_key', count(*), (SELECT count(*) FROM shop_customers)
    FROM (
        SELECT 1 FROM shop_customers t WHERE NOT (customer_id IS NULL)
        GROUP BY customer_id HAVING count(DISTINCT t) > 1
    )
    UNION ALL
    SELECT 'products', 'null_key', count(*) FILTER (product_id IS NULL), count(*)
    FROM products
    UNION ALL
    SELECT 'products', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM products t
    UNION ALL
    SELECT 'products', 'conflicting_key', count(*), (SELECT count(*) FROM products)
    FROM (
        SELECT 1 FROM products t WHERE NOT (product_id IS NULL)
        GROUP BY product_id HAVING count(DISTINCT t) > 1
    )
    UNION ALL
    SELECT 'order_reviews', 'null_key', count(*) FILTER (review_id IS NULL OR order_id IS NULL), count(*)
    FROM order_reviews
    UNION ALL
    SELECT 'order_reviews', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM order_reviews t
    UNION ALL
    SELECT 'order_reviews', 'conflicting_key', count(*), (SELECT count(*) FROM order_reviews)
    FROM (
        SELECT 1 FROM order_reviews t WHERE NOT (review_id IS NULL OR order_id IS NULL)
        GROUP BY review_id, order_id HAVING count(DISTINCT t) > 1
    )
    UNION ALL
    SELECT 'order_items', 'unknown_order', count(order_id), (SELECT count(*) FROM order_items)
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'unknown_order', count(order_id), (SELECT count(*) FROM order_reviews)
    FROM order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'unknown_product', count(product_id), (SELECT count(*) FROM order_items)
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'shop_orders', 'unknown_customer', count(customer_id), (SELECT count(*) FROM shop_orders)
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_orders', 'no_items', count(order_id), (SELECT count(*) FROM shop_orders)
    FROM shop_orders ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'products', 'untranslated', count(product_category_name), (SELECT count(*) FROM products)
    FROM products ANTI JOIN category_translation USING (product_category_name)
)
SELECT * FROM checks
