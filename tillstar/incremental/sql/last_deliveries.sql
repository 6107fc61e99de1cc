WITH source AS (FROM daily_feed)
SELECT invoice, max(_loaded_at) AS _loaded_at FROM {{normalised_source}} WHERE invoice <> '' GROUP BY invoice
