-- The rows of transform_star without their arbitrary sales_key.
WITH source AS (FROM raw_sales)
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, gross_amount::DOUBLE AS gross_amount) FROM {{fact_of_source}}
