WITH loaded_employers AS (SELECT * FROM employers), rates AS (SELECT * FROM exchange_rate)
SELECT * FROM ({{loaded_vacancies}})
