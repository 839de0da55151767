SELECT vac_id, employer_id, income FROM ({{priced_vacancies}}) WHERE income > ({{average_income}})
