-- Every customer row with a padded zip prefix, its town's most common spelling and its state in capitals.
WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(customer_city)), ' +', ' ', 'g'), ' ') AS town
    FROM shop_customers
),
usual AS (
    SELECT town, first(customer_city ORDER BY uses DESC, customer_city) AS city
    FROM (SELECT town, customer_city, count(*) AS uses FROM keyed GROUP BY ALL)
    GROUP BY town
),
standard AS (
    SELECT *,
        CASE WHEN regexp_full_match(customer_zip_code_prefix, '[0-9]{1,5}')
            THEN lpad(customer_zip_code_prefix, 5, '0') ELSE customer_zip_code_prefix END AS prefix,
        upper(trim(customer_state, ' ')) AS state
    FROM keyed LEFT JOIN usual USING (town)
)
SELECT
    customer_id, customer_unique_id,
    prefix AS customer_zip_code_prefix, city AS customer_city, state AS customer_state,
    [prefix, city, state] IS DISTINCT FROM [s.customer_zip_code_prefix, s.customer_city, s.customer_state] AS corrected
FROM standard s
