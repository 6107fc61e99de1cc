SELECT invoice_no, count(*) AS line_count, sum(gross_amount)::DOUBLE AS amount,
       concat_ws(',', if(count(DISTINCT invoice_ts::DATE) > 1, 'day', NULL),
                 if(count(DISTINCT customer_key) > 1, 'customer', NULL),
                 if(count(DISTINCT country_key) > 1, 'country', NULL),
                 if(count(DISTINCT is_return) > 1, 'kind', NULL)) AS differs_in
FROM wh_sales
GROUP BY invoice_no
HAVING differs_in <> ''
