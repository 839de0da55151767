SELECT vac_outid, feed_id, vac_name, employer_id, archived IS true AS archived,
       {{income_formula}} AS income, first_seen, fetched_at AS last_seen
FROM ({{latest_sightings}})
JOIN (SELECT vac_outid, fetched_at AS first_seen FROM ({{first_sightings}})) USING (vac_outid)
LEFT JOIN exchange_rate ON sal_currency = cur_code
