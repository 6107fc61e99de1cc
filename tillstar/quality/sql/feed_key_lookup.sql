WITH source AS (FROM daily_feed), looked_up AS (
    SELECT _loaded_at, customer_id,
           stock_code NOT IN (SELECT stock_code FROM wh_products) AS no_product,
           country_name NOT IN (SELECT country_name FROM wh_countries) AS no_country,
           customer_id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL) AS no_customer
    FROM {{normalised_source}}
    WHERE is_valid
)
SELECT _loaded_at, count(*) AS valid_lines, count(*) FILTER (no_product) AS missing_product,
       count(*) FILTER (no_country) AS missing_country, count(*) FILTER (no_product OR no_country) AS dropped_lines,
       valid_lines - dropped_lines AS keyed_lines,
       count(*) FILTER (NOT no_product AND NOT no_country AND customer_id IS NULL) AS guest_lines,
       count(customer_id) FILTER (NOT no_product AND NOT no_country AND no_customer) AS unknown_customer_lines
FROM looked_up
GROUP BY _loaded_at
