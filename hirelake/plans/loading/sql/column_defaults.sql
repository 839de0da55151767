WITH rates AS (SELECT * FROM exchange_rate), mapped AS (
    SELECT response_id, item_pos, map(list(column_name), list(spelt)) AS field
    FROM ({{vacancy_values}}) WHERE column_name NOT IN ('sal_currency', 'address')
    GROUP BY ALL HAVING bool_and(casts)
), candidates AS (
    SELECT employer_id, items.request_id, items.page, item_pos,
           field['vac_outid']::BIGINT AS vac_outid, field['vac_name'] AS vac_name,
           field['vac_url'] AS vac_url, field['sal_from']::DOUBLE AS sal_from,
           field['sal_to']::DOUBLE AS sal_to, 'RUR' AS sal_currency,
           field['sal_gross']::BOOLEAN AS sal_gross, field['area_name'] AS area_name,
           NULL::VARCHAR AS address, field['vac_requirements'] AS vac_requirements
    FROM ({{vacancy_items}}) items JOIN mapped USING (response_id, item_pos)
    JOIN ({{dependent_join}}) USING (response_id) WHERE counted
), unique_urls AS (
    SELECT * FROM ({{valid_candidates}})
    QUALIFY vac_url IS NULL
         OR row_number() OVER (PARTITION BY vac_url ORDER BY employer_id, request_id, page, item_pos) = 1
)
SELECT row_number() OVER (ORDER BY employer_id, request_id, page, item_pos) AS vac_id,
       vac_outid, vac_name, employer_id, vac_url, sal_from, sal_to, sal_currency, sal_gross,
       {{income_formula}} AS income, area_name, address, vac_requirements
FROM unique_urls
