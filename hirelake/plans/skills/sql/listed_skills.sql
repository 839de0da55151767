-- Shared: the distinct skills of each vacancy.
SELECT DISTINCT vac_outid, trim(lower(typed), ' ') AS skill
FROM (SELECT vac_outid, unnest(key_skills) AS typed FROM vacancy_details) WHERE skill <> ''
