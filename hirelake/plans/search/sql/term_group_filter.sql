SELECT vac_id, coalesce(tools AND tenure, true) AS match_all, coalesce(tools OR tenure, false) AS match_any
FROM (
    SELECT vac_id, contains(vac_requirements, 'SQL') AND contains(vac_requirements, 'Python') AS tools,
           contains(vac_requirements, 'Стаж') AS tenure
    FROM vacancies
)
WHERE match_all OR match_any
