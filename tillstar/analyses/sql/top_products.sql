SELECT row_number() OVER (ORDER BY revenue DESC, product_key)::INT AS revenue_rank, * EXCLUDE (product_key),
       description[:34] || ' (' || stock_code || ')' AS label
FROM {{mart_product_sales}}
WHERE revenue > 0
QUALIFY revenue_rank <= 20
