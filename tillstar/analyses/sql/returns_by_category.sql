SELECT category, sum(returned)::DOUBLE AS returns_amount, sum(sold)::DOUBLE AS gross_revenue,
       round((returns_amount / gross_revenue)::DECIMAL(38, 12), 4)::DOUBLE AS returns_rate
FROM {{fact_lines}} JOIN wh_products USING (product_key)
GROUP BY category
HAVING sum(sold) > 0
