SELECT category, sum(revenue)::DOUBLE AS revenue, count(*) AS products, sum(units)::BIGINT AS units
FROM {{exact_product_sales}}
WHERE revenue > 0
GROUP BY category
