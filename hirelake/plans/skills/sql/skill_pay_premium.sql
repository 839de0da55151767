SELECT *, avg_income / ({{average_income}}) AS premium
FROM (
    SELECT skill, count(*) AS vacancy_count, count(DISTINCT employer_id) AS employer_count,
           avg(income) FILTER (income > 0) AS avg_income
    FROM ({{listed_skills}}) JOIN ({{priced_vacancies}}) USING (vac_outid) GROUP BY skill
)
