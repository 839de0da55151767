SELECT response_id, item_pos, column_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
FROM ({{vacancy_values}}) WHERE NOT casts
