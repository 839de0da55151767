SELECT vac_id, vac_name, income FROM ({{priced_vacancies}}) WHERE income > 0
