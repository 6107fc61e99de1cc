WITH lines AS {{strict_clean_lines}}
SELECT * FROM {{countries_of_lines}}
