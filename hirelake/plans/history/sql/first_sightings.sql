-- Shared: each vacancy's earliest sighting.
SELECT DISTINCT ON (vac_outid) * FROM vacancy_feed WHERE vac_outid IS NOT NULL ORDER BY fetched_at, feed_id
