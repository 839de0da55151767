SELECT title, count(*) AS paid_count, quantile_cont(income, 0.1) AS p10, quantile_cont(income, 0.25) AS p25,
       quantile_cont(income, 0.5) AS p50, quantile_cont(income, 0.75) AS p75, quantile_cont(income, 0.9) AS p90
FROM ({{titled_vacancies}}) WHERE income > 0 GROUP BY title
