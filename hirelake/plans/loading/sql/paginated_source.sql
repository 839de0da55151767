WITH recorded AS ({{employer_responses}})
SELECT * FROM ({{page_outcomes}})
