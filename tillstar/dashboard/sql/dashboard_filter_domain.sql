WITH cells AS {{dashboard_refresh}}, offered(filter_name, filter_value) AS (
    SELECT 'date_min', min(full_date)::VARCHAR FROM cells
    UNION SELECT 'date_max', max(full_date)::VARCHAR FROM cells
    UNION SELECT 'region', region FROM cells
    UNION SELECT 'category', category FROM cells
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY filter_value)::INT AS sort_order
FROM offered
WHERE filter_value IS NOT NULL
