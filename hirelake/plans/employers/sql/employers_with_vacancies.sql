SELECT * FROM employers SEMI JOIN vacancies USING (employer_id)
