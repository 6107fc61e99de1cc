SELECT * FROM {{mart_revenue_monthly}}
