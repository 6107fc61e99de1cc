-- Sources fill up in the order of size per weight. Each possible number of full ones gives a lower bound on the level.
WITH sized AS (SELECT doc_id, source, len(words) AS size FROM {{document_words}}),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS per_weight
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
