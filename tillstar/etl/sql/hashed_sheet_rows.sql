SELECT *, sha1(concat(invoice, '|', stock_code, '|', description, '|', quantity, '|', invoice_date, '|', price, '|',
                      customer_id, '|', country)) AS _row_hash
FROM sheet_rows
