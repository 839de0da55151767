WITH latest AS (
    SELECT vac_outid, plain_text FROM vacancy_details JOIN ({{strip_html}}) USING (detail_id)
    QUALIFY row_number() OVER (PARTITION BY vac_outid ORDER BY fetched_at DESC, detail_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY income DESC, vac_id) AS n, vac_id, vac_name, income,
       {{default_keyword_hit}} AS in_excerpt
FROM ({{priced_vacancies}}) JOIN latest USING (vac_outid)
WHERE regexp_matches(lower(plain_text), 'программист|разработчик|python')
