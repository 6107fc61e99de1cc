WITH found AS (
    SELECT 'invoices' AS request, * FROM wh_sales WHERE invoice_no IN (SELECT invoice FROM {{last_deliveries}})
    UNION ALL
    SELECT 'period', * FROM wh_sales WHERE invoice_ts::DATE BETWEEN DATE '2019-11-25' AND DATE '2019-12-08'
)
SELECT request, sales_key, invoice_no, invoice_ts, strftime(invoice_ts, '%Y-%m') AS ym, stock_code, customer_id,
       country_name, quantity::BIGINT AS quantity, unit_price::DOUBLE AS unit_price,
       gross_amount::DOUBLE AS gross_amount, is_return
FROM found
LEFT JOIN wh_products USING (product_key)
LEFT JOIN wh_customers USING (customer_key)
LEFT JOIN wh_countries USING (country_key)
