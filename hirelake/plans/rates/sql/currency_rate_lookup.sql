SELECT vac_id, sal_currency, cur_rate FROM vacancies LEFT JOIN exchange_rate ON sal_currency = cur_code
