WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS MATERIALIZED (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item, ahead AS run FROM places WHERE is_item AND (place = 1 OR len(ahead) = 10)
), runs AS (
    SELECT row_no, place, width, ahead[1:width] AS run
    FROM places, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE NOT is_item AND width <= len(ahead)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
