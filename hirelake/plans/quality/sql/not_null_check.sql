SELECT feed_id, 'null_vac_outid' AS violation FROM vacancy_feed WHERE vac_outid IS NULL
UNION SELECT feed_id, 'null_vac_name' FROM vacancy_feed WHERE vac_name IS NULL
