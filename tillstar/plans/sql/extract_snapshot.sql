SELECT * REPLACE (price::DOUBLE AS price) FROM {{typed_sheet_rows}}
