-- Shared: the priced vacancies with their normalised title.
SELECT *, regexp_replace(trim(lower(vac_name), ' '), ' +', ' ', 'g') AS title FROM ({{priced_vacancies}})
