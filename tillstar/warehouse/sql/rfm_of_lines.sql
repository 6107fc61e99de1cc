-- The customer mart of a relation named lines.
SELECT customer_key, customer_id, country, ((SELECT max(full_date) FROM lines) - max(full_date))::INT AS recency_days,
       count(DISTINCT order_no) AS frequency, sum(sold)::DOUBLE AS monetary
FROM lines JOIN wh_customers USING (customer_key)
WHERE customer_key <> -1
GROUP BY customer_key, customer_id, country
HAVING bool_or(is_return = 0)
