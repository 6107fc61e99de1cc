-- The customer dimension of a relation named lines.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, 0 AS is_guest,
       coalesce(first(country_name ORDER BY invoice_date DESC, country_name) FILTER (country_name IS NOT NULL),
                'Unknown') AS country,
       min(invoice_date)::DATE AS first_order_date, max(invoice_date)::DATE AS last_order_date,
       count(DISTINCT invoice) AS orders_count
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT -1, NULL, 1, 'Unknown', NULL, NULL, 0
