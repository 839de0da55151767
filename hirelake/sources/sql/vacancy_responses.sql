-- Shared: the vacancy responses with their status.
WITH responses AS (SELECT * FROM vacancy_pages)
{{triaged_responses}}
