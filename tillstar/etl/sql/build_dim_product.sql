WITH votes AS (
    SELECT stock_code, description, count(description) AS votes FROM {{clean_invoice_lines}} GROUP BY ALL
), wordings AS (
    SELECT stock_code, coalesce(first(description ORDER BY votes DESC, description), '') AS description
    FROM votes
    GROUP BY stock_code
)
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code, description, category, is_service
FROM {{classified_wordings}}
