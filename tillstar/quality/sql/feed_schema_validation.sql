SELECT * REPLACE (price::DOUBLE AS price)
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN invoice IS NULL THEN 'null_invoice' END,
        CASE WHEN stock_code IS NULL THEN 'null_stock_code' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN invoice_date IS NULL THEN 'null_invoice_date' END,
        CASE WHEN price IS NULL THEN 'null_price' END,
        CASE WHEN length(invoice) > 32 THEN 'long_invoice' END,
        CASE WHEN length(stock_code) > 32 THEN 'long_stock_code' END,
        CASE WHEN length(description) > 512 THEN 'long_description' END,
        CASE WHEN length(country) > 128 THEN 'long_country' END,
        CASE WHEN quantity < -2147483648 OR quantity > 2147483647 THEN 'quantity_range' END,
        CASE WHEN abs(quantity * price) >= 10000000000 THEN 'amount_range' END
    ) AS reasons
    FROM daily_feed
)
WHERE reasons <> ''
