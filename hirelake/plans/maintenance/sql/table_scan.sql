SELECT vac_id, vac_name, employer_id, vac_url FROM vacancies
