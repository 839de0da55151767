WITH recorded AS ({{vacancy_responses}})
SELECT * FROM ({{page_outcomes}})
