SELECT feed_id, 'unknown_employer' AS violation
FROM vacancy_feed ANTI JOIN employers USING (employer_id) WHERE employer_id IS NOT NULL
UNION
SELECT feed_id, 'unknown_currency'
FROM vacancy_feed ANTI JOIN exchange_rate ON sal_currency = cur_code WHERE sal_currency IS NOT NULL
