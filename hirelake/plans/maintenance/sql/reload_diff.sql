WITH fresh AS (
    SELECT * FROM ({{typed_vacancy_records}}) WHERE counted AND vac_outid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employer_outid, vac_outid
                               ORDER BY fetched_at DESC, response_id DESC, item_pos DESC) = 1
), crawled AS (
    SELECT arg_min(employer_outid, response_id) AS employer_outid
    FROM ({{vacancy_responses}}) WHERE status = 'ok' GROUP BY request_id, page
), held AS (
    SELECT * FROM vacancies JOIN employers USING (employer_id) SEMI JOIN crawled USING (employer_outid)
    QUALIFY vac_id = min(vac_id) OVER (PARTITION BY employer_outid, vac_outid)
), compared AS (
    SELECT employer_outid, vac_outid,
           concat_ws(',', CASE WHEN held.vac_name IS DISTINCT FROM fresh.vac_name THEN 'vac_name' END,
                          CASE WHEN held.sal_from IS DISTINCT FROM fresh.sal_from THEN 'sal_from' END,
                          CASE WHEN held.sal_to IS DISTINCT FROM fresh.sal_to THEN 'sal_to' END,
                          CASE WHEN held.sal_currency IS DISTINCT FROM fresh.sal_currency THEN 'sal_currency' END,
                          CASE WHEN held.sal_gross IS DISTINCT FROM fresh.sal_gross THEN 'sal_gross' END) AS differing,
           CASE WHEN vac_id IS NULL THEN 'added' WHEN response_id IS NULL THEN 'removed'
                WHEN differing <> '' THEN 'changed' END AS change_type
    FROM held FULL JOIN fresh USING (employer_outid, vac_outid)
)
SELECT employer_outid, vac_outid, change_type, CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared WHERE change_type IS NOT NULL
