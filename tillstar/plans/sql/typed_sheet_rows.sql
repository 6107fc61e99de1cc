WITH cells AS (
    SELECT nullif(COLUMNS('^(invoice|stock_code|description|country)$'), ''), _source_sheet,
           try_cast(regexp_extract(COLUMNS('quantity|price|customer_id'),
                                   '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DECIMAL(38, 18)),
           regexp_extract(invoice_date, '^[\s\pZ]*(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)[\s\pZ]*$', 1) AS written_time
    FROM sheet_rows
)
SELECT invoice, stock_code, description, try_cast(trunc(quantity) AS BIGINT) AS quantity,
       try_strptime(written_time, '%Y-%m-%d %H:%M:%S') AS invoice_date,
       try_cast(round(price, 4) AS DECIMAL(12, 4)) AS price, try_cast(trunc(customer_id) AS BIGINT) AS customer_id,
       country, _source_sheet
FROM cells
