SELECT ym, country_name, sum(sold)::DOUBLE AS revenue, count(DISTINCT order_no) AS orders,
       sum(if(customer_key = -1, sold, 0))::DOUBLE AS guest_revenue,
       count(DISTINCT order_no) FILTER (customer_key = -1) AS guest_orders,
       round((guest_revenue / nullif(revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE AS guest_revenue_share
FROM {{fact_lines}} JOIN wh_countries USING (country_key)
WHERE is_return = 0
GROUP BY ym, country_name
