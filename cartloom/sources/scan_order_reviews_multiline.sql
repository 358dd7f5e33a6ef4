-- One typed row per record, which may span lines.
WITH lines AS (
    SELECT dataset, file_name, line_no, regexp_replace(line_text, '\r$', '') AS text
    FROM extract_lines WHERE line_no <> 1 AND dataset = 'order_reviews'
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
)
SELECT
    fields[1] AS review_id,
    fields[2] AS order_id,
    TRY_CAST(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS review_score,
    fields[4] AS review_comment_title,
    fields[5] AS review_comment_message,
    TRY_CAST(fields[6] AS TIMESTAMP) AS review_creation_date,
    TRY_CAST(fields[7] AS TIMESTAMP) AS review_answer_timestamp
FROM split
