SELECT country_key, country_name, region, sum(sold)::DOUBLE AS revenue, count(DISTINCT order_no) AS orders,
       count(DISTINCT customer_key) AS customers
FROM {{fact_lines}} JOIN wh_countries USING (country_key)
GROUP BY ALL
