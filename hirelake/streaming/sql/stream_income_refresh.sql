SELECT vac_id, income, fetched_at AS rate_fetched_at
FROM ({{income_refresh}}) LEFT JOIN ({{latest_rate_entries}}) ON sal_currency = cur_code
