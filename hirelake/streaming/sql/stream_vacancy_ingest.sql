WITH candidates AS ({{typed_vacancy_records}}), rates AS (SELECT * FROM exchange_rate)
SELECT response_id, item_pos, employer_outid, vac_outid, vac_name, vac_url, sal_currency,
       {{income_formula}} AS income
FROM ({{valid_candidates}})
QUALIFY vac_url IS NULL OR row_number() OVER (PARTITION BY vac_url ORDER BY response_id, item_pos) = 1
