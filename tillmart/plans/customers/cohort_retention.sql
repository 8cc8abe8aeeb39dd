WITH dated AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY person) AS cohort_month
    FROM order_terms WHERE is_valid AND person IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT person) AS active_persons, count(DISTINCT person) / cohort_size AS retention,
       count(*) AS orders, coalesce(sum(paid), 0) AS revenue
FROM dated JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
