WITH RECURSIVE listed AS ({{listed_skills}}), everyone AS (
    SELECT count(DISTINCT vac_outid) AS total FROM listed
), held(vac_outid, skills) AS (
    SELECT vac_outid, [skill] FROM listed
    UNION ALL
    SELECT vac_outid, list_append(skills, skill) FROM held JOIN listed USING (vac_outid), everyone
    WHERE skill > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, skill) >= greatest(3, total / 200)
)
SELECT skills, len(skills)::INT AS set_size, count(*) AS vacancy_count, count(*) / total AS support
FROM held, everyone WHERE len(skills) > 1 GROUP BY skills, total
