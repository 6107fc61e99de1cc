SELECT invoice_no, invoice_ts, stock_code, customer_id, country_name, quantity::BIGINT AS quantity,
       unit_price::DOUBLE AS unit_price, gross_amount::DOUBLE AS gross_amount, is_return, NULL::TIMESTAMP AS _loaded_at
FROM wh_sales
LEFT JOIN wh_products USING (product_key)
LEFT JOIN wh_customers USING (customer_key)
LEFT JOIN wh_countries USING (country_key)
WHERE invoice_no NOT IN (SELECT invoice FROM {{last_deliveries}})
UNION ALL
SELECT invoice, invoice_date, stock_code, customer_id, country_name, quantity, price, quantity * price, is_return,
       _loaded_at
FROM {{feed_lines}} JOIN {{last_deliveries}} USING (invoice, _loaded_at)
