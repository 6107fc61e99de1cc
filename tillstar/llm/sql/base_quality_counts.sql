WITH texts AS {{document_words}},
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
),
judged AS (SELECT *, count(*) OVER (PARTITION BY doc_id, five) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS hit FROM judged
),
repeats AS (SELECT doc_id, count(*) FILTER (hit) AS hits FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(hits, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
