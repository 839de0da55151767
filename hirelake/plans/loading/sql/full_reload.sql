WITH loaded_employers AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY employer_id) AS employer_id)
    FROM ({{employer_ingest}}) WHERE regexp_matches(lower(empl_name), 'маркет|софт|логистик')
), rates AS ({{exchange_rate_ingest}})
SELECT row_number() OVER (ORDER BY count(*) DESC, empl_name) AS n, empl_name, count(*) AS vacancy_count
FROM ({{loaded_vacancies}}) JOIN loaded_employers USING (employer_id)
GROUP BY empl_name
