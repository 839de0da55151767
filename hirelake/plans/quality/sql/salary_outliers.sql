SELECT vac_id, title, income, median(income) OVER (PARTITION BY title) AS median_income,
       CASE WHEN round(income / median_income, 6) > 5 THEN 'high'
            WHEN round(median_income / income, 6) > 5 THEN 'low' END AS side
FROM ({{titled_vacancies}}) WHERE income > 0
QUALIFY count(*) OVER (PARTITION BY title) >= 5 AND side IS NOT NULL
