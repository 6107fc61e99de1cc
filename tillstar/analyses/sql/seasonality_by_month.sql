SELECT m.month, month_name, sum(sold)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders
FROM {{fact_lines}} JOIN {{month_names}} AS m ON m.month = month(invoice_ts)
GROUP BY ALL
