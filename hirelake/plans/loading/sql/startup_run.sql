WITH loaded_employers AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY employer_id) AS employer_id)
    FROM ({{employer_ingest}})
    WHERE regexp_matches(lower(empl_name), 'маркет|софт|логистик|строй|фарм|энерго')
), rates AS ({{exchange_rate_ingest}})
SELECT row_number() OVER (ORDER BY income DESC, empl_name, vac_outid, vac_id) AS n,
       vac_id, vac_outid, empl_name, vac_name, income,
       coalesce(income > avg(income) FILTER (income > 0) OVER (), false) AS above_average,
       {{default_keyword_hit}} AS keyword_hit
FROM ({{loaded_vacancies}}) JOIN loaded_employers USING (employer_id)
