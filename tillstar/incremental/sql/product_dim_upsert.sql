WITH votes AS (
    SELECT stock_code, nullif(description, '') AS wording, count(nullif(description, '')) AS votes
    FROM {{feed_lines}}
    GROUP BY ALL
), feed_names AS (
    SELECT stock_code, first(wording ORDER BY votes DESC, wording) AS feed_name FROM votes GROUP BY stock_code
), wordings AS (
    SELECT stock_code, coalesce(feed_name, '') AS description FROM feed_names ANTI JOIN wh_products USING (stock_code)
)
SELECT product_key, stock_code, coalesce(feed_name, description) AS description, category, is_service,
       if(feed_name <> wh_products.description, 'updated', 'unchanged') AS change
FROM wh_products LEFT JOIN feed_names USING (stock_code)
UNION ALL
SELECT (SELECT greatest(max(product_key), 0) FROM wh_products) + row_number() OVER (ORDER BY stock_code), stock_code,
       description, category, is_service, 'inserted'
FROM {{classified_wordings}}
