WITH months_with_losses AS (
    SELECT strftime(invoice_ts, '%Y-%m') FROM wh_sales WHERE invoice_no IN (SELECT invoice FROM {{last_deliveries}})
), merged AS (
    SELECT *, strftime(invoice_ts, '%Y-%m') AS ym, gross_amount::DECIMAL(38, 2) AS amount
    FROM {{fact_incremental_merge}}
)
SELECT ym, sum(if(is_return = 0, amount, 0))::DOUBLE AS gross_revenue,
       sum(if(is_return = 1, -amount, 0))::DOUBLE AS returns_amount, sum(amount)::DOUBLE AS net_revenue,
       count(DISTINCT invoice_no) FILTER (is_return = 0) AS orders,
       sum(if(is_return = 0, quantity, 0))::BIGINT AS units,
       bool_or(_loaded_at IS NOT NULL OR ym IN (FROM months_with_losses))::INT AS refreshed
FROM merged
GROUP BY ym
