SELECT abc_class, count(*) AS products, round(sum(revenue), 2) AS revenue,
       round((count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12), 4)::DOUBLE AS products_share,
       round((sum(revenue) / sum(sum(revenue)) OVER ())::DECIMAL(38, 12), 4)::DOUBLE AS revenue_share,
       max(revenue_rank) AS last_rank
FROM {{abc_products}}
GROUP BY abc_class
