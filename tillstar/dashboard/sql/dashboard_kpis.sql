WITH kept AS {{selected_cells}}, sums AS (
    SELECT selection, round(coalesce(sum(revenue), 0), 2) AS revenue,
           round(coalesce(sum(returns_amount), 0), 2) AS returns_amount, coalesce(sum(units), 0)::BIGINT AS units,
           list(DISTINCT country_name) AS countries,
           if(selection = 'all', min(full_date), DATE '2019-01-01') AS first_day,
           if(selection = 'all', max(full_date), DATE '2019-12-31') AS last_day
    FROM (VALUES ('all'), ('filtered')) AS chosen(selection) LEFT JOIN kept USING (selection)
    GROUP BY selection
), counted AS (
    SELECT *, (SELECT coalesce(sum(orders), 0)::BIGINT FROM {{dashboard_orders}}
               WHERE full_date BETWEEN first_day AND last_day AND list_contains(countries, country_name)) AS orders
    FROM sums
)
SELECT selection, revenue, returns_amount, coalesce(100 * returns_amount / nullif(revenue, 0), 0) AS returns_pct,
       orders, coalesce(revenue / nullif(orders, 0), 0) AS avg_order_value, units
FROM counted
