SELECT 'company_counts' AS report, count(*) AS row_count FROM ({{company_vacancy_counts}})
UNION ALL SELECT 'all_vacancies', count(*) FROM ({{ranked_vacancies}})
UNION ALL SELECT 'above_average', count(*) FROM ({{above_average_vacancies}})
UNION ALL SELECT 'keyword_matches', count(*) FROM ({{keyword_vacancies}})
