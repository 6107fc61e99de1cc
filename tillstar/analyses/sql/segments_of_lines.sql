-- The scores and segments of a relation named lines.
WITH placed AS (
    SELECT *, nullif(count(*) OVER () - 1, 0) AS steps,
           row_number() OVER (ORDER BY recency_days, customer_key) - 1 AS r,
           row_number() OVER (ORDER BY frequency, customer_key) - 1 AS f,
           row_number() OVER (ORDER BY monetary, customer_key) - 1 AS m
    FROM {{rfm_of_lines}}
    WHERE monetary > 0
), fifths AS (
    SELECT * EXCLUDE (steps, r, f, m), greatest(coalesce(ceil(5 * COLUMNS('^[rfm]$') / steps), 3), 1)::INT FROM placed
)
SELECT * EXCLUDE (r, f, m), 6 - r AS r_score, f AS f_score, m AS m_score, concat(r_score, f, m)::INT AS rfm_score,
       -- The segments' names with their conditions.
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Чемпионы'
            WHEN f_score >= 4 THEN 'Лояльные'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Новички'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'В зоне риска'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Спящие'
            ELSE 'Требуют внимания' END AS segment
FROM fifths
