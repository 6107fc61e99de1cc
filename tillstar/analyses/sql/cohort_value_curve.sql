WITH lines AS {{cohort_lines}}, lives AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size,
           unnest(generate_series(datediff('month', cohort_month, (SELECT max(invoice_ts)::DATE FROM lines))))::INT
               AS month_index
    FROM lines
    GROUP BY cohort_month
), cells AS (
    SELECT cohort_month, month_index, cohort_size, count(DISTINCT customer_key) AS active_customers,
           coalesce(sum(gross_amount), 0)::DOUBLE AS revenue
    FROM lives LEFT JOIN lines USING (cohort_month, month_index)
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_index) / cohort_size AS cum_revenue_per_customer
FROM cells
