-- Files with the same data lines as an earlier-named file of their dataset.
WITH contents AS (
    SELECT dataset, file_name, count(*) AS data_lines,
        list((line_no, regexp_replace(line_text, '\r$', '')) ORDER BY line_no) AS content
    FROM extract_lines WHERE line_no <> 1 GROUP BY ALL
)
SELECT dataset, file_name, min(file_name) OVER (PARTITION BY dataset, content) AS original, data_lines
FROM contents
QUALIFY file_name <> original
