-- Scores of the distinct comments that hold each word.
WITH comments AS (
    SELECT DISTINCT review_id, order_id, review_score, review_comment_message AS message
    FROM order_reviews
    WHERE review_comment_message IS NOT NULL AND review_score BETWEEN 1 AND 5
),
words AS (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(message)), '\pL+'))) AS word
    FROM comments
)
SELECT
    word, count(*) AS comment_count, count(*) FILTER (review_score <= 2) AS low_count,
    avg(review_score) AS avg_score,
    avg(CAST(review_score <= 2 AS INTEGER))
        / (SELECT nullif(avg(CAST(review_score <= 2 AS INTEGER)), 0) FROM comments) AS low_lift
FROM words
GROUP BY word
HAVING count(*) >= 5
