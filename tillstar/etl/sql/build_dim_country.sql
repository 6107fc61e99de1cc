WITH lines AS {{clean_invoice_lines}}
SELECT * FROM {{countries_of_lines}}
