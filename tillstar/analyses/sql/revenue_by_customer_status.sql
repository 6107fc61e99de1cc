WITH bought AS (
    SELECT customer_key, date_trunc('month', invoice_ts) AS month, sum(gross_amount) AS spent
    FROM wh_sales
    WHERE is_return = 0
    GROUP BY ALL
), judged AS (
    SELECT *, (SELECT max(month) FROM bought WHERE customer_key = this.customer_key AND month < this.month) AS previous
    FROM bought AS this
)
SELECT strftime(month, '%Y-%m') AS ym,
       CASE WHEN customer_key = -1 THEN 'guest' WHEN previous IS NULL THEN 'new'
            WHEN previous + INTERVAL 1 MONTH = month THEN 'retained' ELSE 'won_back' END AS status,
       count(nullif(customer_key, -1)) AS customers, sum(spent)::DOUBLE AS revenue
FROM judged
GROUP BY ALL
