-- The clean lines of a relation named source.
SELECT * EXCLUDE (country, is_valid) REPLACE (round(price, 2) AS price)
FROM (SELECT DISTINCT * FROM {{normalised_source}})
WHERE is_valid
