WITH held AS (SELECT _row_hash, _source_sheet AS sheet, count(*) AS n FROM {{hashed_sheet_rows}} GROUP BY ALL)
SELECT a.sheet AS sheet_a, b.sheet AS sheet_b, count(*) AS shared_contents, sum(a.n)::BIGINT AS rows_in_a,
       sum(b.n)::BIGINT AS rows_in_b
FROM held AS a JOIN held AS b ON a._row_hash = b._row_hash AND a.sheet < b.sheet
GROUP BY ALL
