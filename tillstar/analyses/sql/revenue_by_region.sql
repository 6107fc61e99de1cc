SELECT region, sum(sold)::DOUBLE AS revenue, count(DISTINCT (country_key, customer_key)) AS customers,
       count(DISTINCT customer_key) AS customers_distinct, count(DISTINCT country_key) AS countries,
       sum(sold) / nullif(sum(sum(sold)) OVER (), 0) AS revenue_share
FROM {{fact_lines}} JOIN wh_countries USING (country_key)
GROUP BY region
