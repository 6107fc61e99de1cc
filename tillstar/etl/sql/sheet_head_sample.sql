SELECT row_id, row_number() OVER (PARTITION BY _source_sheet ORDER BY row_id) AS sheet_row_no, * EXCLUDE (row_id)
FROM sheet_rows
QUALIFY sheet_row_no <= 500
