-- Each line lives from the delivery that adds it to the next one that names its invoice.
WITH source AS (FROM daily_feed), raw AS {{normalised_source}}, sent AS (
    SELECT DISTINCT invoice, _loaded_at FROM raw WHERE invoice <> ''
), lines(invoice_no, added_at, amount) AS (
    SELECT invoice_no, '-infinity'::TIMESTAMP, gross_amount FROM wh_sales
    UNION ALL
    SELECT invoice, _loaded_at, quantity * price FROM {{feed_lines}} WHERE invoice <> ''
), lives AS (
    SELECT *, (SELECT coalesce(min(_loaded_at), 'infinity') FROM sent
               WHERE invoice = invoice_no AND _loaded_at > added_at) AS removed_at
    FROM lines
), counts AS (
    SELECT _loaded_at, count(*) AS received, count(*) FILTER (invoice <> '') AS named,
           count(DISTINCT raw) FILTER (invoice <> '') AS different
    FROM raw
    GROUP BY ALL
)
SELECT _loaded_at, received AS rows_received, received - named AS rows_without_invoice,
       named - different AS duplicate_rows, different - count(*) FILTER (added_at = _loaded_at) AS invalid_rows,
       count(*) FILTER (added_at = _loaded_at) AS lines_added,
       count(*) FILTER (removed_at = _loaded_at) AS lines_removed,
       sum(if(added_at = _loaded_at, amount, 0))::DOUBLE AS amount_added,
       sum(if(removed_at = _loaded_at, amount, 0))::DOUBLE AS amount_removed,
       count(*) FILTER (removed_at > _loaded_at) AS fact_rows,
       sum(if(removed_at > _loaded_at, amount, 0))::DOUBLE AS net_revenue
FROM counts LEFT JOIN lives ON _loaded_at BETWEEN added_at AND removed_at
GROUP BY _loaded_at, received, named, different
