WITH delivered AS (FROM {{feed_lines}} WHERE customer_id IS NOT NULL), members AS (
    SELECT *, 0 AS is_new FROM wh_customers
    UNION ALL
    SELECT (SELECT greatest(max(customer_key), 0) FROM (FROM wh_customers UNION ALL BY NAME FROM wh_sales))
           + row_number() OVER (ORDER BY customer_id),
           customer_id, 0, first(country_name ORDER BY invoice_date DESC, country_name), 1
    FROM delivered ANTI JOIN wh_customers USING (customer_id)
    GROUP BY customer_id
), owned(owner, invoice_no, ts, feed_country) AS (
    SELECT customer_key, invoice_no, invoice_ts, NULL FROM wh_sales
    UNION ALL
    SELECT customer_key, invoice, invoice_date, country_name FROM delivered JOIN members USING (customer_id)
)
SELECT customer_key, customer_id, is_guest,
       coalesce(first(feed_country ORDER BY ts DESC, feed_country NULLS LAST), members.country) AS country,
       min(ts)::DATE AS first_order_date, max(ts)::DATE AS last_order_date,
       count(DISTINCT invoice_no) AS orders_count, is_new
FROM members LEFT JOIN owned ON owner = customer_key AND owner <> -1
GROUP BY customer_key, customer_id, is_guest, members.country, is_new
