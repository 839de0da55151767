SELECT vac_outid, feed_id, fetched_at, employer_id, vac_name, vac_url
FROM ({{latest_sightings}}) WHERE archived IS NOT true
