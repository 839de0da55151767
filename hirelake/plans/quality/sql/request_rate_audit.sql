SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS request_count,
       max(load) AS peak_load, count(*) FILTER (load > 29) AS over_limit
FROM (
    SELECT fetched_at,
           count(*) OVER (ORDER BY epoch_us(fetched_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS load
    FROM ({{union_pages}})
)
GROUP BY minute_start
