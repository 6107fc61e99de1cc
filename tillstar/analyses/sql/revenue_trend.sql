SELECT *,
       round((gross_revenue / nullif(lag(gross_revenue) OVER (ORDER BY ym), 0) - 1)::DECIMAL(38, 12), 4)::DOUBLE
           AS mom_growth,
       round((avg(gross_revenue) OVER (ORDER BY ym ROWS 2 PRECEDING))::DECIMAL(38, 5), 2)::DOUBLE AS revenue_ma3
FROM {{mart_revenue_monthly}}
