SELECT response_id, item_pos, employer_outid, item ->> '$.id' AS raw_id, item ->> '$.name' AS raw_name,
       item ->> '$.employer.name' AS empl_name, item ->> '$.salary.currency' AS sal_currency,
       item ->> '$.address.metro.station_name' AS station_name
FROM ({{vacancy_items}})
