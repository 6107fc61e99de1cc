WITH lines AS (SELECT *, invoice_no AS invoice, invoice_ts AS invoice_date FROM {{strict_clean_lines}})
SELECT * FROM {{customers_of_lines}}
