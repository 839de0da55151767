WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY vac_outid ORDER BY fetched_at) + INTERVAL 168 HOUR AS starts
    FROM ({{active_vacancy_filter}}) WHERE vac_outid IS NOT NULL
)
SELECT vac_outid, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vac_outid ORDER BY fetched_at) AS spell FROM marked)
GROUP BY vac_outid, spell
