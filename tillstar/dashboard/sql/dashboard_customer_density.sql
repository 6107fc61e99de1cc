WITH powers AS (SELECT k::INT AS k, pow(2, k) AS bound FROM range(-8, 64) AS exponents(k))
SELECT f.k AS frequency_bin, m.k AS monetary_bin, count(*) AS customers, round(sum(monetary), 2) AS total_monetary
FROM {{mart_customer_rfm}}
JOIN powers AS f ON frequency >= f.bound AND frequency < 2 * f.bound
JOIN powers AS m ON monetary >= m.bound AND monetary < 2 * m.bound
GROUP BY ALL
