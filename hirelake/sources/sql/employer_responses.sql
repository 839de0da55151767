-- Shared: the employer responses with their status.
WITH responses AS (SELECT * FROM employer_pages)
{{triaged_responses}}
