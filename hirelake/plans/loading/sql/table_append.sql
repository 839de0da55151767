SELECT * FROM employers
UNION ALL
SELECT * REPLACE (employer_id + (SELECT coalesce(max(employer_id), 0) FROM employers) AS employer_id)
FROM ({{employer_ingest}})
