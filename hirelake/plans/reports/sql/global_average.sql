SELECT count(*) AS vacancy_count, count(*) FILTER (income > 0) AS paid_count,
       avg(income) FILTER (income > 0) AS avg_income
FROM ({{priced_vacancies}})
