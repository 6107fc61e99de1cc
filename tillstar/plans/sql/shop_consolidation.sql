WITH source AS (FROM raw_sales), lines AS (
    SELECT 'main' AS origin, wh_sales.*, coalesce(country_name, 'Unknown') AS country_name
    FROM wh_sales LEFT JOIN wh_countries USING (country_key)
    UNION ALL BY NAME
    SELECT 'sister' AS origin, * FROM {{fact_of_source}} JOIN {{build_dim_country}} USING (country_key)
)
SELECT coalesce(origin, 'all') AS shop, strftime(invoice_ts, '%Y-%m') AS ym, country_name,
       sum(if(is_return = 0, gross_amount, 0))::DOUBLE AS gross_revenue,
       sum(if(is_return = 1, -gross_amount, 0))::DOUBLE AS returns_amount,
       count(DISTINCT (origin, invoice_no)) FILTER (is_return = 0) AS orders,
       count(DISTINCT (origin, customer_key)) FILTER (is_return = 0 AND customer_key <> -1) AS customers,
       count(DISTINCT (origin, product_key)) FILTER (is_return = 0) AS products
FROM lines
GROUP BY ym, country_name, ROLLUP (origin)
