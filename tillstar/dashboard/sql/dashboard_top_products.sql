WITH listed AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, product_key)::INT AS overall_rank,
           * EXCLUDE (product_key, invoices)
    FROM {{mart_product_sales}}
    QUALIFY overall_rank <= 200
)
(SELECT 'all' AS selection, * FROM listed ORDER BY overall_rank LIMIT 15)
UNION ALL
(SELECT 'filtered', * FROM listed WHERE category IN ('KITCHEN', 'LIGHTING') ORDER BY overall_rank LIMIT 15)
