SELECT row_number() OVER (ORDER BY vacancy_count DESC, area_name NULLS LAST) AS n, *
FROM (SELECT area_name, count(*) AS vacancy_count FROM vacancies GROUP BY area_name)
