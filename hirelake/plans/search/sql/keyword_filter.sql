SELECT vac_id, vac_name, vac_requirements FROM vacancies WHERE {{default_keyword_hit}}
