SELECT row_number() OVER (ORDER BY place) AS n, income, vac_name, empl_name, area_name, vac_url, sal_currency
FROM ({{named_vacancies}}) SEMI JOIN ({{above_average_filter}}) USING (vac_id)
