-- Shared: each vacancy's most recent sighting.
SELECT * FROM vacancy_feed WHERE vac_outid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vac_outid ORDER BY fetched_at DESC, feed_id DESC) = 1
