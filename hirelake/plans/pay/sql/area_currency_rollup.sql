SELECT CASE grouping(area_name, sal_currency) WHEN 0 THEN 'area_currency' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       area_name, sal_currency, count(*) AS vacancy_count, count(DISTINCT employer_id) AS employer_count,
       avg(income) FILTER (income > 0) AS avg_income
FROM ({{priced_vacancies}}) GROUP BY ROLLUP (area_name, sal_currency)
