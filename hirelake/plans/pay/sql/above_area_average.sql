SELECT area_name, row_number() OVER (PARTITION BY area_name ORDER BY income DESC, vac_id) AS n,
       vac_id, income, area_avg_income
FROM (SELECT *, avg(income) OVER (PARTITION BY area_name) AS area_avg_income
      FROM ({{priced_vacancies}}) WHERE income > 0 AND area_name IS NOT NULL)
WHERE income - area_avg_income > 0.001
