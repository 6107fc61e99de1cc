WITH source AS (FROM raw_sales), judged AS (
    SELECT _source_sheet,
           CASE WHEN row_number() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
                                                     customer_id, country, _source_sheet) > 1 THEN 'duplicate'
                WHEN quantity IS NULL OR price IS NULL OR invoice_date IS NULL OR stock_code IS NULL
                    THEN 'missing_value'
                WHEN price <= 0 THEN 'bad_price'
                WHEN NOT is_valid THEN 'bad_quantity'
                ELSE 'kept' END AS outcome
    FROM {{normalised_source}}
)
SELECT _source_sheet, outcome, count(*) AS row_count,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY _source_sheet))::DECIMAL(38, 9), 1)::DOUBLE
           AS pct_of_sheet
FROM judged
GROUP BY _source_sheet, outcome
