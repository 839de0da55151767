SELECT feed_id, 'long_vac_name' AS violation FROM vacancy_feed WHERE length(rtrim(vac_name, ' ')) > 255
UNION SELECT feed_id, 'long_vac_url' FROM vacancy_feed WHERE length(rtrim(vac_url, ' ')) > 255
UNION SELECT feed_id, 'long_address' FROM vacancy_feed WHERE length(rtrim(address, ' ')) > 255
UNION SELECT feed_id, 'long_area_name' FROM vacancy_feed WHERE length(rtrim(area_name, ' ')) > 200
