WITH seen(customer_id, ts, country_name) AS (
    SELECT customer_id, invoice_date, country_name FROM {{feed_lines}}
    UNION ALL
    SELECT customer_id, invoice_ts, country_name
    FROM wh_sales JOIN wh_customers USING (customer_key) JOIN wh_countries USING (country_key)
), days AS (
    SELECT customer_id, ts::DATE AS valid_from, first(country_name ORDER BY ts DESC, country_name) AS country_name
    FROM seen
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), moves AS (
    FROM days
    QUALIFY country_name IS DISTINCT FROM lag(country_name) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER life::INT AS version, country_name, valid_from,
       lead(valid_from) OVER life AS valid_to, (valid_to IS NULL)::INT AS is_current
FROM moves
WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from)
