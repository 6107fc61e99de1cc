SELECT product_key, stock_code, description, category, sum(sold) AS revenue, sum(sold_units)::BIGINT AS units,
       count(DISTINCT invoice_no) AS invoices
FROM {{fact_lines}} JOIN wh_products USING (product_key)
WHERE is_service = 0
GROUP BY ALL
