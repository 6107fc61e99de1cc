SELECT customer_key, max(invoice_ts) AS last_ts,
       ((SELECT max(invoice_ts)::DATE FROM wh_sales) - max(full_date))::INT AS recency_days,
       count(DISTINCT order_no) AS frequency, sum(sold)::DOUBLE AS monetary
FROM {{fact_lines}}
WHERE customer_key <> -1
GROUP BY customer_key
HAVING bool_or(is_return = 0)
