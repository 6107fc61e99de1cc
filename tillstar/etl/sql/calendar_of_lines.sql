-- The calendar, with English names, over a relation named lines.
WITH days AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM lines
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, strftime(d, '%Y-%m') AS ym, week(d)::INT AS week_iso,
       day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       (isodow(d) > 5)::INT AS is_weekend
FROM days
