WITH source AS (FROM raw_sales)
SELECT invoice, stock_code, description, quantity, invoice_date, price::DOUBLE AS price, customer_id, country_name,
       is_return, _source_sheet
FROM {{clean_source}}
