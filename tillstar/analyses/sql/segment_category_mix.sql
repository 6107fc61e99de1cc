WITH cells AS (
    SELECT if(customer_key = -1, 'guest', coalesce(s.segment, 'none')) AS segment, category,
           sum(sold)::DOUBLE AS revenue, sum(returned)::DOUBLE AS returns_amount, count(DISTINCT order_no) AS orders
    FROM {{fact_lines}} JOIN wh_products USING (product_key) LEFT JOIN {{rfm_segments}} AS s USING (customer_key)
    GROUP BY 1, 2
)
SELECT *, revenue / nullif(round(sum(revenue) OVER (PARTITION BY segment), 2), 0) AS share_of_segment FROM cells
