-- Shared: every employer record with its typed fields.
WITH triaged AS ({{employer_responses}})
SELECT *,
       CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
              OR (json_type(item, '$.id') = 'VARCHAR' AND regexp_full_match(item ->> '$.id', '[0-9]+'))
            THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS employer_outid,
       item ->> '$.name' AS empl_name,
       item ->> '$.alternate_url' AS empl_url,
       employer_outid IS NOT NULL
           AND coalesce(json_type(item, '$.name'), '') NOT IN ('OBJECT', 'ARRAY')
           AND coalesce(json_type(item, '$.alternate_url'), '') NOT IN ('OBJECT', 'ARRAY') AS valid
FROM ({{exploded_records}})
