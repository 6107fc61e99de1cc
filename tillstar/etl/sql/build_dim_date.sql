WITH lines AS {{clean_invoice_lines}}
SELECT calendar.* REPLACE (m.month_name AS month_name, d.day_name AS day_name)
FROM {{calendar_of_lines}} AS calendar
JOIN {{month_names}} AS m USING (month)
JOIN {{day_names}} AS d USING (day_of_week)
