SELECT avg(income) FILTER (income > 0) AS avg_income FROM ({{priced_vacancies}})
