-- The cube's cells under the two default selections.
WITH cells AS {{dashboard_refresh}}
SELECT 'all' AS selection, * FROM cells
UNION ALL
SELECT 'filtered', * FROM cells
WHERE year(full_date) = 2019 AND region IN ('UK', 'Europe') AND category IN ('KITCHEN', 'LIGHTING')
