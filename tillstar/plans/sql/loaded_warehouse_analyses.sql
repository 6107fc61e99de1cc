WITH raw_sales AS {{typed_sheet_rows}}, source AS (FROM raw_sales), wh_sales AS {{fact_of_source}},
wh_customers AS {{build_dim_customer}}, wh_products AS {{build_dim_product}}, wh_countries AS {{build_dim_country}},
results(analysis, label, measures, abc_class) AS (
    SELECT 'mart_revenue_monthly', ym, MAP {
        'gross_revenue': gross_revenue, 'returns_amount': returns_amount, 'net_revenue': net_revenue, 'orders': orders,
        'customers': customers, 'units': units, 'avg_order_value': avg_order_value}, NULL
    FROM {{mart_revenue_monthly}}
    UNION ALL
    SELECT 'mart_returns_monthly', ym,
           MAP {'returns_amount': returns_amount, 'gross_revenue': gross_revenue, 'returns_rate': returns_rate}, NULL
    FROM {{mart_returns_monthly}}
    UNION ALL
    SELECT 'mart_product_sales', stock_code, MAP {'revenue': revenue, 'units': units, 'invoices': invoices}, NULL
    FROM (FROM {{mart_product_sales}} ORDER BY revenue DESC, product_key LIMIT 15)
    UNION ALL
    SELECT 'top_export_countries', country_name,
           MAP {'revenue': revenue, 'orders': orders, 'customers': customers}, NULL
    FROM {{top_export_countries}}
    UNION ALL
    SELECT 'abc_exact_leaders', stock_code, MAP {'revenue': revenue, 'cum_revenue_pct': cum_revenue_pct}, abc_class
    FROM {{abc_exact_leaders}}
    UNION ALL
    SELECT 'rfm_monetary_quintiles', monetary_quintile::VARCHAR, MAP {
        'customers': customers, 'avg_recency_days': avg_recency_days, 'avg_frequency': avg_frequency,
        'avg_monetary': avg_monetary}, NULL
    FROM {{rfm_monetary_quintiles}}
    UNION ALL
    SELECT 'mart_cohort_retention', cohort_month || '+' || month_index, MAP {'active_customers': active_customers}, NULL
    FROM {{mart_cohort_retention}}
    UNION ALL
    SELECT 'order_value_by_dow', day_of_week::VARCHAR, MAP {'orders': orders, 'avg_order_value': avg_order_value}, NULL
    FROM {{order_value_by_dow}}
)
SELECT analysis, label, unnest(map_keys(measures)) AS measure, unnest(map_values(measures))::DOUBLE AS value, abc_class
FROM results
