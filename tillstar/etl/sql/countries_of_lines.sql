-- The country dimension of a relation named lines.
SELECT row_number() OVER (ORDER BY country_name) AS country_key, country_name,
       CASE WHEN country_name = 'United Kingdom' THEN 'UK'
            WHEN country_name = 'Unknown' THEN 'Other'
            -- The markets that the shop counts as Europe.
            WHEN country_name IN (
                'Ireland', 'France', 'Germany', 'Spain', 'Portugal', 'Italy', 'Belgium', 'Netherlands', 'Switzerland',
                'Austria', 'Norway', 'Sweden', 'Finland', 'Denmark', 'Poland', 'Czech Republic', 'Greece', 'Cyprus',
                'Malta', 'Lithuania', 'Iceland', 'Channel Islands', 'Lebanon', 'European Community'
            ) THEN 'Europe'
            ELSE 'World' END AS region
FROM lines
WHERE country_name IS NOT NULL
GROUP BY country_name
