-- The true counts that approx_slice_distincts estimates.
WITH slices AS (
    SELECT ym, region, category, sum(sold)::DOUBLE AS revenue, count(DISTINCT order_no) AS orders,
           count(DISTINCT nullif(customer_key, -1)) AS customers
    FROM {{fact_lines}} JOIN wh_countries USING (country_key) JOIN wh_products USING (product_key)
    WHERE is_return = 0
    GROUP BY GROUPING SETS ((ym, region), (region, category), ())
    HAVING count(*) > 0
)
SELECT if(region IS NULL, 'total', if(ym IS NULL, 'region_category', 'month_region')) AS level,
       * REPLACE (coalesce(ym, 'ALL') AS ym, coalesce(region, 'ALL') AS region, coalesce(category, 'ALL') AS category)
FROM slices
