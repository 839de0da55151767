SELECT response_id, item_pos,
       CASE WHEN json_type(item, '$.id') NOT IN ('OBJECT', 'ARRAY') THEN item ->> '$.id' END AS raw_id,
       CASE WHEN json_type(item, '$.name') NOT IN ('OBJECT', 'ARRAY') THEN empl_name END AS raw_name,
       CASE WHEN json_type(item, '$.alternate_url') NOT IN ('OBJECT', 'ARRAY') THEN empl_url END AS raw_url
FROM ({{employer_records}})
