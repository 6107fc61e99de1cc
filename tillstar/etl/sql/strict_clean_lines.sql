WITH typed AS (
    SELECT row_id, trim(invoice, ' ') AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
           nullif(trim(description, ' '), '') AS description, try_cast(quantity AS BIGINT) AS quantity,
           try_strptime(trim(invoice_date, ' '), '%Y-%m-%d %H:%M:%S') AS invoice_ts,
           try_cast(price AS DECIMAL(12, 4))::DOUBLE AS unit_price,
           try_cast(regexp_extract(customer_id, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS BIGINT)
               AS customer_id,
           -- The source's country spellings with their proper names.
           CASE trim(country, ' ') WHEN 'EIRE' THEN 'Ireland' WHEN 'USA' THEN 'United States'
                WHEN 'RSA' THEN 'South Africa' WHEN 'Unspecified' THEN 'Unknown' WHEN '' THEN 'Unknown'
                ELSE trim(country, ' ') END AS country_name,
           (invoice_no[1] IN ('C', 'c'))::INT AS is_return
    FROM {{staging_hash_merge}}
    WHERE regexp_full_match(quantity, '-?\d+') AND regexp_full_match(price, '\d+(\.\d+)?')
      AND regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
)
SELECT * FROM typed WHERE invoice_ts IS NOT NULL AND unit_price > 0 AND sign(quantity) = 1 - 2 * is_return
