WITH source AS (FROM daily_feed)
SELECT * FROM {{clean_source}}
