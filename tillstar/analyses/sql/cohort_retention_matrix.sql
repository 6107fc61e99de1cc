WITH shares AS (
    SELECT cohort_month, 'm' || month_index AS cell,
           max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
           round((active_customers / cohort_size)::DECIMAL(38, 12), 3)::DOUBLE AS share
    FROM {{mart_cohort_retention}}
    QUALIFY dense_rank() OVER (ORDER BY cohort_month) <= 13
)
SELECT *
FROM shares
PIVOT (max(share) FOR cell IN ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12'))
