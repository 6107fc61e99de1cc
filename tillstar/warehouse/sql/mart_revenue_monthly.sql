SELECT ym, sum(sold)::DOUBLE AS gross_revenue, sum(returned)::DOUBLE AS returns_amount,
       sum(gross_amount)::DOUBLE AS net_revenue, count(DISTINCT order_no) AS orders,
       count(DISTINCT customer_key) FILTER (is_return = 0) AS customers, sum(sold_units)::BIGINT AS units,
       round(((sum(sold) * 1000)::BIGINT // nullif(orders, 0)) * 0.001, 2)::DOUBLE AS avg_order_value
FROM {{fact_lines}}
GROUP BY ym
