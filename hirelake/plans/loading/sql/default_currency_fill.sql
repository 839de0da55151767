SELECT request_id, page, item_pos,
       CASE WHEN kind IS NULL THEN 'RUR' WHEN kind = 'VARCHAR' THEN item ->> '$.salary.currency' END AS sal_currency,
       kind IS NULL AS defaulted
FROM (SELECT *, json_type(item, '$.salary.currency') AS kind FROM ({{vacancy_items}}) WHERE counted)
