SELECT place AS n, empl_name, vac_name, income, vac_url, sal_currency FROM ({{named_vacancies}})
