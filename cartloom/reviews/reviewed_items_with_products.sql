-- Each item row with each review row of its order and each listing of its product.
SELECT i.*, r.review_id, r.review_score, p.product_category_name
FROM order_items i JOIN order_reviews r USING (order_id) JOIN products p USING (product_id)
