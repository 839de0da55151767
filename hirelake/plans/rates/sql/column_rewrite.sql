SELECT vac_id, vac_outid, vac_name, employer_id, vac_url, sal_from, sal_to, sal_currency, sal_gross,
       income, area_name, address, vac_requirements
FROM ({{priced_vacancies}})
