WITH RECURSIVE fitted(step, title, area_name, y, effect) AS (
    SELECT 0, title, area_name, ln(income), 0::DOUBLE
    FROM ({{titled_vacancies}}) WHERE income > 0 AND area_name IS NOT NULL
    UNION ALL
    SELECT step + 1, title, area_name, y, avg(y - title_effect) OVER (PARTITION BY area_name)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY title) AS title_effect FROM fitted WHERE step < 10)
)
SELECT area_name, count(*) AS paid_count, exp(max(effect)) AS pay_index
FROM fitted WHERE step = 10 GROUP BY area_name
