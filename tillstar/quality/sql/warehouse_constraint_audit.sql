WITH checks(check_name, table_name, violations) AS (
    VALUES
    ('unique_sales_key', 's', (SELECT count(*) FROM (SELECT 1 FROM wh_sales GROUP BY sales_key HAVING count(*) > 1))),
    ('unique_customer_key', 'c',
     (SELECT count(*) FROM (SELECT 1 FROM wh_customers GROUP BY customer_key HAVING count(*) > 1))),
    ('unique_customer_id', 'c',
     (SELECT count(*) FROM (SELECT 1 FROM wh_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('unique_product_key', 'p',
     (SELECT count(*) FROM (SELECT 1 FROM wh_products GROUP BY product_key HAVING count(*) > 1))),
    ('unique_stock_code', 'p',
     (SELECT count(*) FROM (SELECT 1 FROM wh_products GROUP BY stock_code HAVING count(*) > 1))),
    ('unique_country_key', 'n',
     (SELECT count(*) FROM (SELECT 1 FROM wh_countries GROUP BY country_key HAVING count(*) > 1))),
    ('unique_country_name', 'n',
     (SELECT count(*) FROM (SELECT 1 FROM wh_countries GROUP BY country_name HAVING count(*) > 1))),
    ('orphan_customer', 's', (SELECT count(*) FROM wh_sales ANTI JOIN wh_customers USING (customer_key))),
    ('orphan_product', 's', (SELECT count(*) FROM wh_sales ANTI JOIN wh_products USING (product_key))),
    ('orphan_country', 's', (SELECT count(*) FROM wh_sales ANTI JOIN wh_countries USING (country_key))),
    ('wrong_date_key', 's', (SELECT count(*) FROM wh_sales WHERE date_key <> strftime(invoice_ts, '%Y%m%d')::INT)),
    ('wrong_amount', 's', (SELECT count(*) FROM wh_sales WHERE gross_amount <> quantity::BIGINT * unit_price)),
    ('wrong_sign', 's', (SELECT count(*) FROM wh_sales WHERE [is_return, sign(quantity)] NOT IN ([0, 1], [1, -1]))),
    ('price_not_positive', 's', (SELECT count(*) FROM wh_sales WHERE unit_price <= 0))
), sizes(table_name, rows_checked) AS (
    VALUES ('s', (SELECT count(*) FROM wh_sales)), ('c', (SELECT count(*) FROM wh_customers)),
           ('p', (SELECT count(*) FROM wh_products)), ('n', (SELECT count(*) FROM wh_countries))
)
SELECT check_name, rows_checked, violations FROM checks JOIN sizes USING (table_name)
