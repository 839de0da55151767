-- Shared: the priced vacancies of known employers, with their place in the pay order.
SELECT *, row_number() OVER (ORDER BY income DESC, empl_name NULLS LAST, vac_outid, vac_id) AS place
FROM ({{priced_vacancies}}) JOIN employers USING (employer_id)
