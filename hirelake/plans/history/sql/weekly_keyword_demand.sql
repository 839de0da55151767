WITH weeks AS (
    SELECT date_trunc('week', fetched_at AT TIME ZONE 'UTC')::DATE AS week_start, keyword,
           count(*) AS new_vacancies,
           count(*) FILTER (contains(lower(vac_name), keyword) OR contains(lower(vac_requirements), keyword)) AS mentions
    FROM ({{first_sightings}}), unnest(['программист', 'разработчик', 'python', 'sql', 'vba']) tracked(keyword)
    GROUP BY ALL
)
SELECT weeks.*, weeks.mentions / weeks.new_vacancies AS share, earlier.mentions AS previous_mentions
FROM weeks LEFT JOIN weeks earlier ON earlier.keyword = weeks.keyword AND earlier.week_start = weeks.week_start - 7
