WITH kept AS {{selected_cells}}, bars(selection, series, label, revenue) AS (
    SELECT selection, 'month', ym, round(sum(revenue), 2) FROM kept GROUP BY ALL
    UNION ALL SELECT selection, 'category', category, round(sum(revenue), 2) FROM kept GROUP BY ALL
    UNION ALL SELECT selection, 'country', country_name, round(sum(revenue), 2) FROM kept GROUP BY ALL
)
SELECT selection, series, label,
       row_number() OVER (PARTITION BY selection, series ORDER BY if(series <> 'month', -revenue, NULL), label)::INT
           AS sort_order,
       revenue
FROM bars
QUALIFY series <> 'country' OR sort_order <= 10
