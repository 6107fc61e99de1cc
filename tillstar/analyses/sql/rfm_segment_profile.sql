SELECT segment, count(*) AS customers,
       round(avg(recency_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_recency,
       round(avg(frequency)::DECIMAL(38, 9), 2)::DOUBLE AS avg_frequency,
       round(avg(monetary)::DECIMAL(38, 8), 2)::DOUBLE AS avg_monetary,
       round(sum(monetary), 2) AS total_monetary,
       round((sum(monetary) / sum(sum(monetary)) OVER ())::DECIMAL(38, 12), 4)::DOUBLE AS revenue_share
FROM {{rfm_segments}}
GROUP BY segment
