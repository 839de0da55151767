SELECT vac_id, income FROM ({{priced_vacancies}})
