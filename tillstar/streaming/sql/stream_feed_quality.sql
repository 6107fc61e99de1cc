SELECT _loaded_at, count(*) AS row_count,
       count(*) FILTER (quantity IS NULL OR price IS NULL OR invoice_date IS NULL OR stock_code IS NULL)
           AS incomplete_rows,
       count(*) - count(customer_id) AS missing_customer_rows, count(*) FILTER (invoice[1] = 'C') AS returns_rows,
       count(*) FILTER (quantity <= 0) AS quantity_le_zero, count(*) FILTER (price <= 0) AS price_le_zero,
       count(*) FILTER (invoice_date::DATE < _loaded_at::DATE - 7) AS late_rows,
       min(invoice_date) AS date_min, max(invoice_date) AS date_max
FROM daily_feed
GROUP BY _loaded_at
