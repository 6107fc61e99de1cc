-- The fact of a relation named source, without its arbitrary sales_key.
SELECT strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       if(customer_id IS NULL, -1, dense_rank() OVER (ORDER BY customer_id NULLS LAST)) AS customer_key,
       dense_rank() OVER (ORDER BY stock_code) AS product_key, dense_rank() OVER (ORDER BY country_name) AS country_key,
       coalesce(invoice, '<NA>') AS invoice_no, invoice_date AS invoice_ts, quantity, price AS unit_price,
       quantity * price AS gross_amount, is_return
FROM {{clean_source}}
