-- The true counts that approx_profile_distincts estimates.
SELECT if(grouping(_source_sheet) = 1, 'all', 'sheet') AS scope, coalesce(_source_sheet, '') AS sheet,
       count(*) AS row_count, count(DISTINCT invoice) AS invoices, count(DISTINCT stock_code) AS stock_codes,
       count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries
FROM raw_sales
GROUP BY ROLLUP (_source_sheet)
