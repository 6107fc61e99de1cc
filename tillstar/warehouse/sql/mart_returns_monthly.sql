SELECT ym, returns_amount, gross_revenue,
       round((returns_amount / nullif(gross_revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE AS returns_rate
FROM {{mart_revenue_monthly}}
