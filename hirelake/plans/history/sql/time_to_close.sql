SELECT employer_id, count(*) AS vacancy_count, count(duration) AS closed_count,
       avg(duration) AS avg_days, median(duration) AS median_days
FROM (
    SELECT employer_id, (epoch_us(closed_at) - epoch_us(fetched_at)) / 86400e6 AS duration
    FROM ({{first_sightings}})
    LEFT JOIN (SELECT vac_outid, min(fetched_at) AS closed_at FROM vacancy_feed WHERE archived GROUP BY vac_outid)
        USING (vac_outid)
)
WHERE employer_id IS NOT NULL GROUP BY employer_id
