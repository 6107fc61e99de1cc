WITH lines AS (
    SELECT try_strptime(trim(invoice_date, ' '), '%Y-%m-%d %H:%M:%S') AS invoice_date
    FROM sheet_rows
    WHERE regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
)
SELECT * FROM {{calendar_of_lines}}
