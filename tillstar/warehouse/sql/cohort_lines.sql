-- The identified customers' sales with their cohort.
SELECT *, datediff('month', cohort_month, invoice_ts::DATE)::INT AS month_index
FROM (
    SELECT *, date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM wh_sales
    WHERE is_return = 0 AND customer_key <> -1
)
