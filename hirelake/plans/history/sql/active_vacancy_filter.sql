SELECT DISTINCT vac_outid, feed_id, fetched_at, employer_id, vac_name, vac_url
FROM vacancy_feed WHERE archived IS NOT true
