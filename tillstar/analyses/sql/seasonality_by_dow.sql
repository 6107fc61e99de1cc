SELECT day_of_week, day_name, sum(sold)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders,
       round((revenue / orders)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
FROM {{fact_lines}} JOIN {{day_names}} ON day_of_week = isodow(invoice_ts)
GROUP BY day_of_week, day_name
