WITH deciding AS (
    SELECT * FROM ({{valid_sightings}}) WHERE vac_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vac_url ORDER BY fetched_at DESC, feed_id DESC) = 1
), listed AS (
    SELECT * FROM deciding WHERE archived IS NOT true
), merged AS (
    SELECT *, 'kept' AS action FROM vacancies ANTI JOIN deciding USING (vac_url)
    UNION ALL BY NAME
    SELECT vac_id, listed.*, 'updated' AS action FROM vacancies JOIN listed USING (vac_url)
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(vac_id), 0) FROM vacancies) + row_number() OVER (ORDER BY feed_id) AS vac_id,
           *, 'inserted' AS action
    FROM listed ANTI JOIN vacancies USING (vac_url)
)
SELECT * EXCLUDE (feed_id, fetched_at, landed_at, archived, cur_code, cur_rate) FROM merged
