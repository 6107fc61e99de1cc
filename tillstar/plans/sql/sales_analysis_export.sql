SELECT 'revenue_monthly' AS table_name, count(*) AS row_count FROM {{revenue_trend}}
UNION ALL SELECT 'returns_monthly', count(*) FROM {{mart_returns_monthly}}
UNION ALL SELECT 'seasonality_by_month', count(*) FROM {{seasonality_by_month}}
UNION ALL SELECT 'seasonality_by_dow', count(*) FROM {{seasonality_by_dow}}
UNION ALL SELECT 'abc_products', count(*) FROM {{abc_products}}
UNION ALL SELECT 'abc_summary', count(*) FROM {{abc_summary}}
UNION ALL SELECT 'top20_products', count(*) FROM {{top_products}}
UNION ALL SELECT 'revenue_by_category', count(*) FROM {{revenue_by_category}}
UNION ALL SELECT 'returns_by_category', count(*) FROM {{returns_by_category}}
UNION ALL SELECT 'top15_countries', count(*) FROM {{top_countries}}
UNION ALL SELECT 'revenue_by_region', count(*) FROM {{revenue_by_region}}
UNION ALL SELECT 'customer_rfm', count(*) FROM {{rfm_segments}}
UNION ALL SELECT 'rfm_segment_profile', count(*) FROM {{rfm_segment_profile}}
UNION ALL SELECT 'rfm_cluster_profile', least(4, count(DISTINCT (recency_days, frequency, monetary)))
          FROM {{rfm_segments}}
