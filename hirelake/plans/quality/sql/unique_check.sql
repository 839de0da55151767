SELECT feed_id, 'url_stored' AS violation FROM vacancy_feed SEMI JOIN vacancies USING (vac_url)
UNION
SELECT feed_id, 'url_repeated' FROM vacancy_feed
WHERE vac_url IS NOT NULL QUALIFY feed_id > min(feed_id) OVER (PARTITION BY vac_url)
