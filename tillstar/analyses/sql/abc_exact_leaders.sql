SELECT product_key, stock_code, description, revenue::DOUBLE AS revenue, round(pct, 2)::DOUBLE AS cum_revenue_pct,
       if(pct <= 80, 'A', if(pct <= 95, 'B', 'C')) AS abc_class
FROM (
    SELECT *, (sum(100 * revenue) OVER (ORDER BY -revenue) / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 12) AS pct
    FROM {{exact_product_sales}}
    QUALIFY row_number() OVER (ORDER BY revenue DESC, product_key) <= 30
)
