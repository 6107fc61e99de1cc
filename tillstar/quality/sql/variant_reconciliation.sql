WITH source AS {{typed_sheet_rows}}, main_sizes AS (
    SELECT [count(*), count(DISTINCT customer_id) + 1, count(DISTINCT stock_code), count(DISTINCT country_name),
            coalesce(max(invoice_date)::DATE - min(invoice_date)::DATE + 1, 0)]
    FROM {{clean_source}}
), strict_sizes AS (
    SELECT [count(stock_code || country_name), count(DISTINCT customer_id) + 1, count(DISTINCT stock_code),
            count(DISTINCT country_name), (SELECT count(*) FROM {{strict_dim_date}})]
    FROM {{strict_clean_lines}}
)
SELECT *, main_count - strict_count AS difference
FROM (
    SELECT unnest(['fact_rows', 'customers', 'products', 'countries', 'dates']) AS measure,
           unnest((FROM main_sizes)) AS main_count, unnest((FROM strict_sizes)) AS strict_count
)
