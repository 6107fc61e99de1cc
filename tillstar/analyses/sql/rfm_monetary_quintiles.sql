SELECT fifth::INT AS monetary_quintile, count(*) AS customers,
       round(avg(recency_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_recency_days,
       round(avg(frequency)::DECIMAL(38, 9), 2)::DOUBLE AS avg_frequency,
       round(avg(monetary)::DECIMAL(38, 8), 2)::DOUBLE AS avg_monetary
FROM (SELECT *, ntile(5) OVER (ORDER BY monetary, customer_key) AS fifth FROM {{mart_customer_rfm}})
GROUP BY fifth
