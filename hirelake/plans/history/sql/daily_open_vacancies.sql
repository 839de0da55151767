WITH feed AS (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day FROM vacancy_feed)
SELECT snapshot_day, area_name, count(*) AS open_count
FROM (
    SELECT * FROM (SELECT DISTINCT fetch_day AS snapshot_day FROM feed)
    JOIN feed ON fetch_day <= snapshot_day AND vac_outid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, vac_outid ORDER BY fetched_at DESC, feed_id DESC) = 1
)
WHERE archived IS NOT true GROUP BY snapshot_day, area_name
