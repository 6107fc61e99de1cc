SELECT day_of_week, day_name, count(DISTINCT order_no) AS orders,
       round((sum(sold) / orders)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
FROM {{fact_lines}} JOIN {{day_names}} ON day_of_week = isodow(invoice_ts)
WHERE is_return = 0
GROUP BY day_of_week, day_name
