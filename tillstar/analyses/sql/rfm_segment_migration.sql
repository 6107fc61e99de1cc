WITH dated AS (
    SELECT *, full_date <= max(full_date) OVER () - 365 AS is_early FROM {{fact_lines}}
), earlier AS (
    WITH lines AS (FROM dated WHERE is_early) SELECT * FROM {{segments_of_lines}}
), since AS (
    SELECT customer_key, sum(sold) AS spent FROM dated WHERE NOT is_early GROUP BY customer_key
)
SELECT coalesce(earlier.segment, 'none') AS from_segment, coalesce(later.segment, 'none') AS to_segment,
       count(*) AS customers, coalesce(sum(spent), 0)::DOUBLE AS revenue_since
FROM earlier FULL JOIN {{rfm_segments}} AS later USING (customer_key) LEFT JOIN since USING (customer_key)
GROUP BY ALL
