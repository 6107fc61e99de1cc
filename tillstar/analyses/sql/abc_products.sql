WITH shares AS (
    SELECT *, sum(revenue) OVER () AS whole, round((revenue / whole)::DECIMAL(38, 14), 5) AS share
    FROM {{exact_product_sales}}
    WHERE revenue > 0
), summed AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(share) OVER best AS shares, sum(revenue) OVER best AS earned
    FROM shares
    WINDOW best AS (ORDER BY revenue DESC, product_key)
)
SELECT product_key, stock_code, description, category, revenue::DOUBLE AS revenue, units, invoices, revenue_rank,
       share::DOUBLE AS revenue_share, shares::DOUBLE AS cum_share,
       if(shares <= 0.80, 'A', if(shares <= 0.95, 'B', 'C')) AS abc_class,
       if(100 * earned <= 80 * whole, 'A', if(100 * earned <= 95 * whole, 'B', 'C')) AS exact_class
FROM summed
