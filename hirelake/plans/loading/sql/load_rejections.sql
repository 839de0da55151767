WITH judged_responses AS (
    SELECT response_id, employer_id,
           CASE WHEN status <> 'ok' THEN status
                WHEN response_id > min(response_id) FILTER (status = 'ok')
                                   OVER (PARTITION BY landed.request_id, landed.page) THEN 'superseded'
                WHEN employer_id IS NULL THEN 'no_owner' END AS reason
    FROM ({{vacancy_responses}}) landed LEFT JOIN ({{dependent_join}}) USING (response_id)
), wrong_types AS (
    SELECT response_id, item_pos, 'wrong_type_' || arg_min(column_name, list_position(
               ['vac_outid', 'vac_name', 'vac_url', 'sal_from', 'sal_to', 'sal_currency', 'sal_gross',
                'area_name', 'address', 'vac_requirements'], column_name)) AS wrong_type
    FROM ({{record_type_check}}) GROUP BY ALL
), checked AS (
    SELECT response_id, employer_id, items.request_id, items.page, item_pos, vac_url[:255] AS url,
           coalesce(reason, wrong_type, CASE
               WHEN vac_outid IS NULL THEN 'null_vac_outid'
               WHEN vac_name IS NULL THEN 'null_vac_name'
               WHEN length(rtrim(vac_name, ' ')) > 255 THEN 'long_vac_name'
               WHEN length(rtrim(vac_url, ' ')) > 255 THEN 'long_vac_url'
               WHEN length(rtrim(area_name, ' ')) > 200 THEN 'long_area_name'
               WHEN length(rtrim(address, ' ')) > 255 THEN 'long_address'
               WHEN sal_currency IS NOT NULL AND sal_currency NOT IN (SELECT cur_code FROM exchange_rate)
               THEN 'unknown_currency' END) AS broken
    FROM ({{vacancy_items}}) items JOIN judged_responses USING (response_id)
    LEFT JOIN wrong_types USING (response_id, item_pos)
    LEFT JOIN ({{typed_vacancy_records}}) USING (response_id, item_pos)
), units AS (
    SELECT 'response' AS unit, reason, response_id FROM judged_responses
    UNION ALL
    SELECT 'record', coalesce(broken, CASE WHEN url IS NOT NULL AND row_number() OVER (
               PARTITION BY broken, url ORDER BY employer_id, request_id, page, item_pos) > 1
               THEN 'url_repeated' END), response_id
    FROM checked
)
SELECT unit, coalesce(reason, 'loaded') AS outcome, count(*) AS total, min(response_id) AS first_response_id
FROM units GROUP BY ALL
