-- Shared: one row per vacancy record and mapped column, and whether the value casts.
SELECT response_id, item_pos, column_name,
       json_type(item, path) AS kind,
       json_extract_string(item, path) AS spelt,
       CASE WHEN kind IS NULL OR kind = 'NULL' THEN true
            WHEN target = 'text' THEN kind NOT IN ('OBJECT', 'ARRAY')
            WHEN target = 'boolean' THEN kind = 'BOOLEAN'
            WHEN target = 'bigint' THEN TRY_CAST(spelt AS BIGINT) IS NOT NULL
                 AND (kind IN ('BIGINT', 'UBIGINT') OR (kind = 'VARCHAR' AND regexp_full_match(spelt, '[0-9]+')))
            ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (kind = 'VARCHAR' AND regexp_full_match(spelt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
       END AS casts
FROM ({{vacancy_items}}), (VALUES
    ('vac_outid', '$.id', 'bigint'),
    ('vac_name', '$.name', 'text'),
    ('vac_url', '$.alternate_url', 'text'),
    ('sal_from', '$.salary.from', 'double'),
    ('sal_to', '$.salary.to', 'double'),
    ('sal_currency', '$.salary.currency', 'text'),
    ('sal_gross', '$.salary.gross', 'boolean'),
    ('area_name', '$.area.name', 'text'),
    ('address', '$.address.raw', 'text'),
    ('vac_requirements', '$.snippet.requirement', 'text')
) fields(column_name, path, target)
