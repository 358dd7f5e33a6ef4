-- The greatest usable review row of each order, and the number of its distinct rows.
SELECT *, count(*) OVER (PARTITION BY order_id) AS version_count
FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
        review_id DESC NULLS LAST, review_score DESC,
        review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST
) = 1
