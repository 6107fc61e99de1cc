WITH source AS {{typed_sheet_rows}}, wh_sales AS {{fact_of_source}}
SELECT * FROM {{mart_revenue_monthly}}
