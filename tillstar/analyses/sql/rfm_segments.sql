WITH lines AS {{fact_lines}}
SELECT * FROM {{segments_of_lines}}
