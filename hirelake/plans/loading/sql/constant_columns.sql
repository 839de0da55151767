SELECT response_id, item_pos, request_id, page, item ->> '$.id' AS employer_outid, empl_name, empl_url,
       'jobs.example' AS board
FROM ({{employer_records}})
