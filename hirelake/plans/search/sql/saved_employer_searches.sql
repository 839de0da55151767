WITH hits AS (
    SELECT DISTINCT search_id, employer_id
    FROM (SELECT search_id, unnest(string_split(lower(query_text), '+')) AS term
          FROM saved_searches WHERE kind = 'employers')
    JOIN employers ON contains(lower(empl_name), term)
)
SELECT search_id, count(DISTINCT employer_id) AS employer_count, count(vac_id) AS vacancy_count,
       avg(income) FILTER (income > 0) AS avg_income
FROM saved_searches LEFT JOIN hits USING (search_id) LEFT JOIN ({{priced_vacancies}}) USING (employer_id)
WHERE kind = 'employers' GROUP BY search_id
