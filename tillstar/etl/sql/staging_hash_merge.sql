SELECT _row_hash, * EXCLUDE (_row_hash)
FROM {{hashed_sheet_rows}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY _row_hash)
