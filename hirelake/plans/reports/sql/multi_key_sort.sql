SELECT empl_name, vac_name, income, vac_url, sal_currency, vac_outid, vac_id
FROM ({{named_vacancies}}) ORDER BY place
