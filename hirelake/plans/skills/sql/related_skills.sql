WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS demand FROM ({{listed_skills}})
), pairs AS (
    SELECT a.skill, b.skill AS related_skill, count(*) AS together,
           count(*) * (SELECT count(DISTINCT vac_outid) FROM listed) / (a.demand * b.demand) AS lift
    FROM listed a JOIN listed b ON a.vac_outid = b.vac_outid AND a.skill <> b.skill
    GROUP BY a.skill, b.skill, a.demand, b.demand HAVING count(*) >= 2
)
SELECT skill, (row_number() OVER (PARTITION BY skill ORDER BY together DESC, related_skill))::INT AS n,
       related_skill, together, lift
FROM pairs QUALIFY n <= 5
