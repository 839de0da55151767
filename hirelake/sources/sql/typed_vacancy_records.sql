-- Shared: the vacancy records whose every value casts, with their typed fields.
SELECT response_id, request_id, employer_outid, page, fetched_at, item_pos, counted,
       TRY_CAST(item ->> '$.id' AS BIGINT) AS vac_outid,
       item ->> '$.name' AS vac_name,
       item ->> '$.alternate_url' AS vac_url,
       TRY_CAST(item ->> '$.salary.from' AS DOUBLE) AS sal_from,
       TRY_CAST(item ->> '$.salary.to' AS DOUBLE) AS sal_to,
       item ->> '$.salary.currency' AS sal_currency,
       TRY_CAST(item ->> '$.salary.gross' AS BOOLEAN) AS sal_gross,
       item ->> '$.area.name' AS area_name,
       item ->> '$.address.raw' AS address,
       item ->> '$.snippet.requirement' AS vac_requirements
FROM ({{vacancy_items}})
ANTI JOIN (SELECT * FROM ({{vacancy_values}}) WHERE NOT casts) USING (response_id, item_pos)
