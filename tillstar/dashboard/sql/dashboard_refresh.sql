SELECT full_date, ym, country_name, region, category, sum(sold)::DOUBLE AS revenue,
       sum(returned)::DOUBLE AS returns_amount, sum(sold_units)::BIGINT AS units
FROM {{fact_lines}} JOIN wh_countries USING (country_key) JOIN wh_products USING (product_key)
GROUP BY ALL
