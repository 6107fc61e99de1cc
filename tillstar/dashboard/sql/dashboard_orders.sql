SELECT full_date, country_name, count(DISTINCT order_no) AS orders
FROM {{fact_lines}} JOIN wh_countries USING (country_key)
GROUP BY ALL
