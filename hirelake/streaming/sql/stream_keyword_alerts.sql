-- An alert may name any matching sighting. When the feed comes as one batch, it names the lowest.
SELECT search_id, vac_outid, min(feed_id) AS feed_id
FROM (SELECT *, lower(vac_name) AS title, lower(vac_requirements) AS needs FROM vacancy_feed)
JOIN ({{keyword_terms}}) ON title LIKE pattern OR needs LIKE pattern
WHERE vac_outid IS NOT NULL AND archived IS NOT true
GROUP BY search_id, vac_outid
