-- The rows of warehouse_nightly_merge without their arbitrary sales_key.
WITH delivered AS (FROM {{feed_lines}} JOIN {{last_deliveries}} USING (invoice, _loaded_at)), customers AS (
    SELECT customer_id, min(customer_key) AS customer_key FROM wh_customers GROUP BY ALL
    UNION ALL
    SELECT DISTINCT customer_id,
           (SELECT greatest(max(customer_key), 0) FROM (FROM wh_customers UNION ALL BY NAME FROM wh_sales))
           + dense_rank() OVER (ORDER BY customer_id)
    FROM delivered ANTI JOIN wh_customers USING (customer_id)
), products AS (
    SELECT stock_code, min(product_key) AS product_key FROM wh_products GROUP BY ALL
    UNION ALL
    SELECT DISTINCT stock_code,
           (SELECT greatest(max(product_key), 0) FROM (FROM wh_products UNION ALL BY NAME FROM wh_sales))
           + dense_rank() OVER (ORDER BY stock_code)
    FROM delivered ANTI JOIN wh_products USING (stock_code)
), countries AS (
    SELECT country_name, min(country_key) AS country_key FROM wh_countries GROUP BY ALL
    UNION ALL
    SELECT DISTINCT country_name,
           (SELECT greatest(max(country_key), 0) FROM (FROM wh_countries UNION ALL BY NAME FROM wh_sales))
           + dense_rank() OVER (ORDER BY country_name)
    FROM delivered ANTI JOIN wh_countries USING (country_name)
)
SELECT * EXCLUDE (sales_key)
         REPLACE (quantity::BIGINT AS quantity, unit_price::DOUBLE AS unit_price, gross_amount::DOUBLE AS gross_amount)
FROM wh_sales
WHERE invoice_no NOT IN (SELECT invoice FROM {{last_deliveries}})
UNION ALL
SELECT strftime(invoice_date, '%Y%m%d')::INT, coalesce(customer_key, -1), product_key, country_key, invoice,
       invoice_date, quantity, price, quantity * price, is_return
FROM delivered
JOIN products USING (stock_code)
JOIN countries USING (country_name)
LEFT JOIN customers USING (customer_id)
