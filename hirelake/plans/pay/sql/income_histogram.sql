WITH paid AS (SELECT least(income, 500000) AS income FROM ({{positive_income_filter}}))
SELECT band_from, count(income) AS vacancy_count,
       sum(vacancy_count) OVER (ORDER BY band_from) / nullif(sum(vacancy_count) OVER (), 0) AS cumulative_share
FROM range(0, 500001, 10000) bands(band_from)
LEFT JOIN paid ON income >= band_from AND income < band_from + 10000
GROUP BY band_from
