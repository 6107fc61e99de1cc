WITH trend AS {{revenue_trend}}
SELECT min(full_date) || ' — ' || max(full_date) AS period, count(DISTINCT ym) AS months,
       coalesce(sum(sold), 0)::DOUBLE AS gross_revenue, coalesce(sum(returned), 0)::DOUBLE AS returns_amount,
       coalesce(sum(sold - returned), 0)::DOUBLE AS net_revenue,
       round((returns_amount / nullif(gross_revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE AS returns_rate,
       count(DISTINCT order_no) AS orders,
       count(DISTINCT nullif(customer_key, -1)) FILTER (is_return = 0) AS customers,
       coalesce(sum(sold_units), 0)::BIGINT AS units,
       round(((sum(sold) * 1000)::BIGINT // nullif(orders, 0)) * 0.001, 2)::DOUBLE AS avg_order_value,
       round((units * 1000 // nullif(orders, 0)) * 0.001, 2)::DOUBLE AS avg_items_per_order,
       round(((sum(sold) * 1000)::BIGINT // nullif(customers, 0)) * 0.001, 2)::DOUBLE AS revenue_per_customer,
       round((sum(if(customer_key = -1, sold, 0)) / nullif(gross_revenue, 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS guest_revenue_share,
       (SELECT mom_growth FROM trend ORDER BY ym DESC LIMIT 1) AS mom_growth_last,
       (SELECT ym FROM trend ORDER BY gross_revenue DESC, ym LIMIT 1) AS best_month,
       (SELECT max(gross_revenue) FROM trend) AS best_month_revenue
FROM {{fact_lines}}
