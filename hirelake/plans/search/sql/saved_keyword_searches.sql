WITH hits AS (
    SELECT DISTINCT search_id, vac_id, income, place
    FROM (SELECT *, lower(vac_name) AS title, lower(vac_requirements) AS needs FROM ({{named_vacancies}}))
    JOIN ({{keyword_terms}}) ON title LIKE pattern OR needs LIKE pattern
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY place))::INT AS n, vac_id, income,
       count(*) OVER (PARTITION BY search_id) AS match_count
FROM hits QUALIFY n <= 10
