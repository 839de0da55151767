-- Shared: every vacancy record as JSON.
WITH triaged AS ({{vacancy_responses}})
{{exploded_records}}
