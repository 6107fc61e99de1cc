WITH figures AS (FROM {{dashboard_kpis}} UNION ALL SELECT 'cleared', 0, 0, 0, 0, 0, 0), products AS (
    SELECT *, row_number() OVER (PARTITION BY selection ORDER BY overall_rank) AS place FROM {{dashboard_top_products}}
)
SELECT selection, 'kpi' AS widget, unnest(range(1, 7))::INT AS position,
       unnest(['revenue', 'returns_amount', 'returns_pct', 'orders', 'avg_order_value', 'units']) AS label,
       unnest([revenue, returns_amount, returns_pct, orders, avg_order_value, units])::DOUBLE AS value
FROM figures
UNION ALL
SELECT selection, series, sort_order, label, revenue FROM {{dashboard_series}}
UNION ALL
SELECT unnest(if(selection = 'all', ['all', 'cleared'], [selection])), 'product', place::INT, stock_code, revenue
FROM products
UNION ALL
SELECT unnest(['all', 'filtered', 'cleared']), 'customers',
       row_number() OVER (ORDER BY frequency_bin, monetary_bin)::INT,
       frequency_bin || ':' || monetary_bin, customers
FROM {{dashboard_customer_density}}
