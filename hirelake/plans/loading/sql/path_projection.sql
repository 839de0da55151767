SELECT response_id, item_pos, item ->> '$.id' AS vac_outid, item ->> '$.name' AS vac_name,
       item ->> '$.alternate_url' AS vac_url, item ->> '$.salary.from' AS sal_from,
       item ->> '$.salary.to' AS sal_to, item ->> '$.salary.currency' AS sal_currency,
       item ->> '$.salary.gross' AS sal_gross, item ->> '$.area.name' AS area_name,
       item ->> '$.address.raw' AS address, item ->> '$.snippet.requirement' AS vac_requirements
FROM ({{vacancy_items}})
