SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, area_name,
       count(*) FILTER (NOT late) AS sightings, count(*) FILTER (late) AS late_rows,
       avg(income) FILTER (NOT late AND income > 0) AS avg_income
FROM (
    SELECT DISTINCT ON (feed_id) *, landed_at > fetched_at + INTERVAL 24 HOUR AS late, {{income_formula}} AS income
    FROM vacancy_feed LEFT JOIN exchange_rate ON sal_currency = cur_code
)
GROUP BY fetch_day, area_name
