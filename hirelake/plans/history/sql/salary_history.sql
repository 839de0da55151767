WITH marked AS (
    SELECT *, (sal_from, sal_to, sal_currency, sal_gross) IS DISTINCT FROM
              lag((sal_from, sal_to, sal_currency, sal_gross))
                  OVER (PARTITION BY vac_outid ORDER BY fetched_at, feed_id) AS starts
    FROM (SELECT DISTINCT ON (feed_id) * FROM vacancy_feed WHERE vac_outid IS NOT NULL)
), versions AS (
    SELECT vac_outid, version, sal_from, sal_to, sal_currency, sal_gross,
           min(fetched_at) AS valid_from, count(*) AS sightings
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY vac_outid ORDER BY fetched_at, feed_id))::INT AS version
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (sightings), lead(valid_from) OVER (PARTITION BY vac_outid ORDER BY version) AS valid_to, sightings
FROM versions
