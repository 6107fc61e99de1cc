SELECT invoice_no, country_name, min(invoice_ts) AS first_ts, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(gross_amount)::DOUBLE AS amount
FROM wh_sales JOIN wh_countries USING (country_key)
WHERE is_return = 0 AND year(invoice_ts) IN (2018, 2019)
  AND country_name IN ('Spain', 'United Kingdom', 'Côte d''Ivoire')
GROUP BY invoice_no, country_name
HAVING sum(gross_amount) >= 500
