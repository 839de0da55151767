SELECT response_id, request_id, page, employer_outid, min(employer_id) AS employer_id
FROM vacancy_pages JOIN employers USING (employer_outid)
WHERE contains(empl_url, 'jobs.example')
GROUP BY ALL
