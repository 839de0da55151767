SELECT (SELECT coalesce(max(vac_id), 0) FROM vacancies) + row_number() OVER (ORDER BY feed_id) AS vac_id,
       feed_id, vac_outid, vac_name, employer_id, vac_url, sal_currency
FROM (
    SELECT * FROM ({{valid_sightings}}) ANTI JOIN vacancies USING (vac_url)
    QUALIFY vac_url IS NULL OR feed_id = min(feed_id) OVER (PARTITION BY vac_url)
)
