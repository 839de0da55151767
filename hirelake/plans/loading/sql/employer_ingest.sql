SELECT row_number() OVER (ORDER BY request_id, page, item_pos) AS employer_id, employer_outid, empl_name, empl_url
FROM ({{employer_records}}) WHERE counted AND valid
