-- The fact with its calendar columns, and its figures split between sales and returns.
SELECT *, invoice_ts::DATE AS full_date, strftime(invoice_ts, '%Y-%m') AS ym,
       gross_amount * (is_return = 0)::INT AS sold, -gross_amount * (is_return = 1)::INT AS returned,
       quantity * (is_return = 0)::INT AS sold_units, if(is_return = 0, invoice_no, NULL) AS order_no
FROM wh_sales
