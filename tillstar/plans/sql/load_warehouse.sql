WITH clean AS (SELECT *, strftime(invoice_date, '%Y-%m') AS ym FROM {{clean_invoice_lines}}), bought AS (
    SELECT customer_id, ym, min(ym) OVER (PARTITION BY customer_id) AS cohort
    FROM clean
    WHERE is_return = 0 AND customer_id IS NOT NULL
)
SELECT 'staging' AS object_name, 'table' AS kind, count(*) AS row_count FROM raw_sales
UNION ALL SELECT 'fact_sales', 'table', count(*) FROM clean
UNION ALL SELECT 'dim_product', 'table', count(DISTINCT stock_code) FROM clean
UNION ALL SELECT 'dim_country', 'table', count(DISTINCT country_name) FROM clean
UNION ALL SELECT 'dim_customer', 'table', count(DISTINCT customer_id) + 1 FROM clean
UNION ALL SELECT 'dim_date', 'table', coalesce(max(invoice_date)::DATE - min(invoice_date)::DATE + 1, 0) FROM clean
UNION ALL SELECT 'v_revenue_monthly', 'view', count(DISTINCT ym) FROM clean
UNION ALL SELECT 'v_returns_monthly', 'view', count(DISTINCT ym) FROM clean
UNION ALL SELECT 'v_top_products', 'view', count(*) FROM {{build_dim_product}} WHERE is_service = 0
UNION ALL SELECT 'v_sales_by_country', 'view', count(DISTINCT country_name) FROM clean
UNION ALL SELECT 'v_customer_rfm', 'view', count(DISTINCT customer_id) FROM bought
UNION ALL SELECT 'v_cohort_retention', 'view', count(DISTINCT (cohort, ym)) FROM bought
