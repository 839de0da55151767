SELECT empl_name, count(*) AS vacancy_count, count(paid) AS paid_count, min(paid) AS min_income,
       avg(paid) AS avg_income, median(paid) AS median_income, max(paid) AS max_income,
       count(*) FILTER (above) AS above_count
FROM (SELECT empl_name, CASE WHEN income > 0 THEN income END AS paid, income > ({{average_income}}) AS above
      FROM ({{named_vacancies}}))
GROUP BY empl_name
