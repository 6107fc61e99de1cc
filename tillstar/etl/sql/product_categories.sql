WITH source AS (FROM raw_sales), wordings AS (
    SELECT DISTINCT stock_code, coalesce(description, '') AS description
    FROM {{normalised_source}}
    WHERE stock_code IS NOT NULL
)
SELECT * EXCLUDE (words) FROM {{classified_wordings}}
