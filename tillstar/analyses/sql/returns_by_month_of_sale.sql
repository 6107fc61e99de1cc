WITH lines AS {{fact_lines}}, purchases AS (FROM lines WHERE is_return = 0 AND customer_key <> -1), traced AS (
    SELECT coalesce(p.ym, 'unmatched') AS ym, sum(r.returned) AS returned, count(*) AS return_lines,
           avg(r.full_date - p.full_date) AS days
    FROM (FROM lines WHERE is_return = 1) AS r
    ASOF LEFT JOIN purchases AS p
        ON r.customer_key = p.customer_key AND r.product_key = p.product_key AND r.full_date >= p.full_date
    GROUP BY 1
)
SELECT ym, coalesce(sold, 0)::DOUBLE AS identified_revenue, coalesce(returned, 0)::DOUBLE AS returns_amount,
       coalesce(return_lines, 0) AS return_lines,
       round((returns_amount / nullif(identified_revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE AS returns_rate,
       round(days::DECIMAL(38, 9), 1)::DOUBLE AS avg_days_to_return
FROM (SELECT ym, sum(sold) AS sold FROM purchases GROUP BY ym) FULL JOIN traced USING (ym)
