SELECT feed_id, seen.vac_outid, detail_id,
       (epoch_us(detail.fetched_at) - epoch_us(seen.fetched_at)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT feed_id, vac_outid, fetched_at FROM vacancy_feed WHERE vac_outid IS NOT NULL) seen
LEFT JOIN vacancy_details detail
       ON detail.vac_outid = seen.vac_outid
      AND detail.fetched_at BETWEEN seen.fetched_at AND seen.fetched_at + INTERVAL 2 HOUR
