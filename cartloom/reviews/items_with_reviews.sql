-- Each item row with each review row of its order.
SELECT i.*, r.review_id, r.review_score
FROM order_items i JOIN order_reviews r USING (order_id)
