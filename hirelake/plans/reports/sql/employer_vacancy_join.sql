SELECT vac_id, vac_name, employer_id, empl_name FROM vacancies JOIN employers USING (employer_id)
