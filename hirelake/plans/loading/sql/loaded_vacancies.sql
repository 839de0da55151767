-- Shared: the vacancies that load for the enclosing query's "loaded_employers" and "rates".
WITH candidates AS (
    SELECT * FROM ({{typed_vacancy_records}})
    JOIN (SELECT employer_outid, min(employer_id) AS employer_id FROM loaded_employers
          WHERE contains(empl_url, 'jobs.example') GROUP BY employer_outid) USING (employer_outid)
    WHERE counted
), unique_urls AS (
    SELECT * FROM ({{valid_candidates}})
    QUALIFY vac_url IS NULL
         OR row_number() OVER (PARTITION BY vac_url ORDER BY employer_id, request_id, page, item_pos) = 1
)
SELECT row_number() OVER (ORDER BY employer_id, request_id, page, item_pos) AS vac_id,
       vac_outid, vac_name, employer_id, vac_url, sal_from, sal_to, sal_currency, sal_gross,
       {{income_formula}} AS income, area_name, address, vac_requirements
FROM unique_urls
