SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start,
       count(*) AS responses,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'challenge') AS challenge,
       count(*) FILTER (status = 'missing_section') AS missing_section,
       count(*) FILTER (status <> 'ok') / count(*) AS failure_share
FROM ({{vacancy_responses}}), range(4) steps(back)
GROUP BY window_start
