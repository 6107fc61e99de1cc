-- The rows of a relation named source with their text normalised, and whether they are valid.
WITH trimmed AS (
    SELECT * EXCLUDE (invoice, stock_code, description, country),
           regexp_replace(COLUMNS('^(invoice|stock_code|description|country)$'),
                          '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
    FROM source
), flagged AS (
    SELECT * REPLACE (upper(stock_code) AS stock_code, coalesce(country, '') AS country),
           coalesce(invoice[1] IN ('C', 'c'), false)::INT AS is_return
    FROM trimmed
)
SELECT *,
       -- The source's country spellings with their proper names.
       CASE country WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States' WHEN 'RSA' THEN 'South Africa'
                    WHEN 'Unspecified' THEN 'Unknown' WHEN '' THEN 'Unknown' ELSE country END AS country_name,
       coalesce(stock_code IS NOT NULL AND invoice_date IS NOT NULL AND price > 0
                AND sign(quantity) = 1 - 2 * is_return, false) AS is_valid
FROM flagged
