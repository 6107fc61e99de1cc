-- The rows of demand_forecast without the forecast itself.
WITH sold AS (
    SELECT product_key, quantity, date_trunc('month', (SELECT max(invoice_ts) FROM wh_sales)) AS last_month,
           datediff('month', invoice_ts, (SELECT max(invoice_ts) FROM wh_sales)) AS months_ago
    FROM wh_sales JOIN wh_products USING (product_key)
    WHERE is_return = 0 AND is_service = 0
)
SELECT product_key, strftime(last_month - to_months(tested), '%Y-%m') AS ym,
       sum(if(months_ago = tested, quantity, 0))::BIGINT AS actual_units,
       sum(if(months_ago = 4, quantity, 0))::BIGINT AS naive_units
FROM (SELECT *, unnest([1, 2, 3]) AS tested FROM sold)
GROUP BY product_key, ym
HAVING max(months_ago) > 3
