SELECT row_number() OVER (ORDER BY vacancy_count DESC, empl_name NULLS LAST) AS n, *
FROM ({{count_by_employer_name}})
