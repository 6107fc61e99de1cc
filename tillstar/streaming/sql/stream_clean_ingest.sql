SELECT invoice, stock_code, description, quantity, invoice_date, price::DOUBLE AS price, customer_id, country_name,
       is_return, _loaded_at
FROM {{feed_lines}}
