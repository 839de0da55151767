WITH rated AS (
    SELECT feed.*, entry.fetched_at AS rate_fetched_at,
           CASE WHEN entry.turn IS NULL THEN kept.cur_rate ELSE entry.cur_rate END AS cur_rate
    FROM vacancy_feed feed
    LEFT JOIN ({{rate_entries}}) entry
           ON feed.sal_currency = entry.cur_code AND entry.fetched_at <= feed.fetched_at
    LEFT JOIN exchange_rate kept ON feed.sal_currency = kept.cur_code
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY entry.turn DESC) = 1
)
SELECT feed_id, cur_rate, rate_fetched_at, {{income_formula}} AS income FROM rated
