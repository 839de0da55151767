SELECT (SELECT coalesce(max(vac_id), 0) FROM vacancies) + row_number() OVER (ORDER BY landed_at, feed_id) AS vac_id, *
FROM (SELECT DISTINCT feed_id, landed_at FROM vacancy_feed)
