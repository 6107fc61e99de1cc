SELECT count(*) AS row_count, count(*) - count(COLUMNS('^[a-z].*')) AS "null_\0",
       round((100 * (count(*) - count(customer_id)) / nullif(count(*), 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS missing_customer_pct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sales)) AS full_duplicates,
       min(invoice_date) AS date_min, max(invoice_date) AS date_max,
       count(*) FILTER (invoice[1] = 'C') AS returns_rows,
       min(quantity) AS quantity_min, max(quantity) AS quantity_max,
       count(*) FILTER (quantity <= 0) AS quantity_le_zero,
       min(price)::DOUBLE AS price_min, max(price)::DOUBLE AS price_max, count(*) FILTER (price <= 0) AS price_le_zero,
       count(DISTINCT [invoice]) AS distinct_invoices, count(DISTINCT stock_code) AS distinct_stock_codes,
       count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT country) AS distinct_countries
FROM raw_sales
