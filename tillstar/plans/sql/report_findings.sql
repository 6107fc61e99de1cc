WITH classes AS {{abc_summary}}, segments AS {{rfm_segment_profile}},
     top_segment AS (FROM segments ORDER BY total_monetary DESC, segment LIMIT 1)
SELECT (SELECT products FROM classes WHERE abc_class = 'A') AS class_a_products,
       (SELECT products_share FROM classes WHERE abc_class = 'A') AS class_a_products_share,
       (SELECT revenue_share FROM classes WHERE abc_class = 'A') AS class_a_revenue_share,
       (SELECT revenue_share FROM classes WHERE abc_class = 'C') AS class_c_revenue_share,
       (SELECT sum(if(country_name = 'United Kingdom', revenue, 0)) / nullif(round(sum(revenue), 2), 0)
        FROM {{top_countries}}) AS uk_share_top15,
       (SELECT revenue_share FROM {{revenue_by_region}} WHERE region = 'UK') AS uk_share_all,
       (SELECT count(*) FROM segments) AS segments,
       (SELECT segment FROM top_segment) AS top_segment,
       (SELECT revenue_share FROM top_segment) AS top_segment_share,
       (SELECT customers FROM segments WHERE segment = 'Чемпионы') AS champions,
       (SELECT revenue_share FROM segments WHERE segment = 'Чемпионы') AS champions_share,
       (SELECT guest_revenue_share FROM {{kpi_summary}}) AS guest_revenue_share
