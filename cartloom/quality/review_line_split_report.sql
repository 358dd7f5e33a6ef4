-- Lines against records in each review file.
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
    SELECT file_name, count(*) AS lines, count(*) FILTER (text <> '') AS filled
    FROM numbered GROUP BY dataset, file_name, record_no
)
SELECT
    file_name,
    CAST(coalesce(sum(filled), 0) AS BIGINT) AS line_rows,
    count(lines) AS record_count,
    count(*) FILTER (lines > 1) AS split_records,
    line_rows - record_count AS junk_rows,
    coalesce(max(lines), 0) AS max_record_lines
FROM (SELECT DISTINCT file_name FROM extract_lines WHERE dataset = 'order_reviews')
LEFT JOIN (SELECT * FROM records WHERE filled > 0) USING (file_name)
GROUP BY file_name
