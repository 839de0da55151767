WITH deciding AS (
    SELECT * FROM ({{employer_records}}) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY employer_outid
                               ORDER BY fetched_at DESC, response_id DESC, item_pos DESC) = 1
)
SELECT *, 'kept' AS action FROM employers ANTI JOIN deciding USING (employer_outid)
UNION ALL
SELECT employer_id, employer_outid, deciding.empl_name, deciding.empl_url,
       CASE WHEN deciding.empl_name IS DISTINCT FROM employers.empl_name
              OR deciding.empl_url IS DISTINCT FROM employers.empl_url THEN 'updated' ELSE 'kept' END
FROM employers JOIN deciding USING (employer_outid)
UNION ALL
SELECT (SELECT coalesce(max(employer_id), 0) FROM employers)
           + row_number() OVER (ORDER BY fetched_at, response_id, item_pos),
       employer_outid, empl_name, empl_url, 'inserted'
FROM deciding ANTI JOIN employers USING (employer_outid)
