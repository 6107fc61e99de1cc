WITH source AS (FROM daily_feed), sent AS (
    SELECT *, is_valid AND _loaded_at = max(_loaded_at) OVER (PARTITION BY invoice) AS counts
    FROM {{normalised_source}}
    WHERE invoice <> ''
)
SELECT invoice AS invoice_no, count(DISTINCT _loaded_at) AS deliveries, max(_loaded_at) AS last_loaded_at,
       count(*) FILTER (counts) AS line_count, sum(if(counts, quantity, 0))::BIGINT AS units,
       sum(if(counts, quantity * round(price, 2), 0))::DOUBLE AS amount
FROM sent
GROUP BY invoice
