SELECT row_number() OVER (ORDER BY revenue DESC, country_key)::INT AS revenue_rank, * EXCLUDE (country_key)
FROM {{mart_country_sales}}
QUALIFY revenue_rank <= 15
