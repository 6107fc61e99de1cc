SELECT cohort_month, month_index, count(DISTINCT customer_key) AS active_customers FROM {{cohort_lines}} GROUP BY ALL
