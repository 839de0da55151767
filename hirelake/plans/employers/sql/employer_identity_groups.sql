WITH RECURSIVE named AS ({{named_employers}}), links AS (
    SELECT a.employer_id AS source, b.employer_id AS target FROM named a JOIN named b USING (employer_outid)
    UNION
    SELECT a.employer_id, b.employer_id FROM named a JOIN named b USING (name) WHERE name <> ''
), reached(employer_id, other) AS (
    SELECT employer_id, employer_id FROM employers
    UNION
    SELECT employer_id, target FROM reached JOIN links ON other = source
)
SELECT reached.employer_id, min(other) AS company_id, count(DISTINCT other) AS company_size,
       count(vac_id) AS company_vacancies
FROM reached LEFT JOIN vacancies ON vacancies.employer_id = other
GROUP BY reached.employer_id
