-- The rows of strict_star_load without their arbitrary sales_key.
SELECT strftime(invoice_ts, '%Y%m%d')::INT AS date_key, coalesce(customer_key, -1) AS customer_key, product_key,
       country_key, invoice_no, invoice_ts, quantity, round(line.unit_price::DECIMAL(12, 4), 2)::DOUBLE AS unit_price,
       round(quantity * line.unit_price::DECIMAL(12, 4), 2)::DOUBLE AS gross_amount, is_return
FROM {{strict_clean_lines}} AS line
JOIN {{strict_dim_product}} USING (stock_code)
JOIN {{strict_dim_country}} USING (country_name)
LEFT JOIN {{strict_dim_customer}} USING (customer_id)
