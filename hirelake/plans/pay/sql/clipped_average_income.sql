WITH RECURSIVE kept(step, area_name, income) AS (
    SELECT 0, area_name, income FROM ({{priced_vacancies}}) WHERE income > 0
    UNION ALL
    SELECT step + 1, area_name, income
    FROM (
        SELECT *, abs(income - avg(income) OVER area) > 3 * coalesce(stddev_samp(income) OVER area, 0) + 0.01 AS outlying
        FROM kept WINDOW area AS (PARTITION BY area_name)
    )
    QUALIFY bool_or(outlying) OVER (PARTITION BY area_name) AND NOT outlying
), steps AS (
    SELECT area_name, step, count(*) AS size, avg(income) AS mean FROM kept GROUP BY area_name, step
)
SELECT area_name, max(size) AS paid_count, min(size) AS kept_count, max(step) AS rounds,
       arg_max(mean, step) AS avg_income
FROM steps GROUP BY area_name
