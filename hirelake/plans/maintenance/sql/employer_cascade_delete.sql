WITH doomed AS (SELECT employer_id FROM employers WHERE contains(empl_url, 'jobs.example') IS NOT true)
SELECT 'employers' AS table_name, employer_id AS row_id, employer_id FROM doomed
UNION ALL
SELECT 'vacancies', vac_id, employer_id FROM vacancies JOIN doomed USING (employer_id)
