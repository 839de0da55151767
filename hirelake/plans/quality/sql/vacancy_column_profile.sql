WITH feed AS (SELECT DISTINCT ON (feed_id) * FROM vacancy_feed)
SELECT 'vac_outid' AS column_name, count(*) AS row_count, count(*) - count(vac_outid) AS null_count,
       count(DISTINCT vac_outid) AS distinct_count, NULL::BIGINT AS blank_count, NULL::INT AS max_length FROM feed
UNION ALL
SELECT 'vac_name', count(*), count(*) - count(vac_name), count(DISTINCT vac_name),
       count(*) FILTER (trim(vac_name, ' ') = ''), max(length(vac_name))::INT FROM feed
UNION ALL
SELECT 'employer_id', count(*), count(*) - count(employer_id), count(DISTINCT employer_id), NULL, NULL FROM feed
UNION ALL
SELECT 'vac_url', count(*), count(*) - count(vac_url), count(DISTINCT vac_url),
       count(*) FILTER (trim(vac_url, ' ') = ''), max(length(vac_url))::INT FROM feed
UNION ALL
SELECT 'sal_from', count(*), count(*) - count(sal_from), count(DISTINCT sal_from), NULL, NULL FROM feed
UNION ALL
SELECT 'sal_to', count(*), count(*) - count(sal_to), count(DISTINCT sal_to), NULL, NULL FROM feed
UNION ALL
SELECT 'sal_currency', count(*), count(*) - count(sal_currency), count(DISTINCT sal_currency),
       count(*) FILTER (trim(sal_currency, ' ') = ''), max(length(sal_currency))::INT FROM feed
UNION ALL
SELECT 'sal_gross', count(*), count(*) - count(sal_gross), count(DISTINCT sal_gross), NULL, NULL FROM feed
UNION ALL
SELECT 'area_name', count(*), count(*) - count(area_name), count(DISTINCT area_name),
       count(*) FILTER (trim(area_name, ' ') = ''), max(length(area_name))::INT FROM feed
UNION ALL
SELECT 'address', count(*), count(*) - count(address), count(DISTINCT address),
       count(*) FILTER (trim(address, ' ') = ''), max(length(address))::INT FROM feed
UNION ALL
SELECT 'vac_requirements', count(*), count(*) - count(vac_requirements), count(DISTINCT vac_requirements),
       count(*) FILTER (trim(vac_requirements, ' ') = ''), max(length(vac_requirements))::INT FROM feed
