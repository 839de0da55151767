WITH compared AS (
    SELECT earlier.sal_currency, earlier.income AS old_income, later.income AS new_income,
           coalesce(earlier.income > ({{average_income}}), false) AS was_above,
           coalesce(later.income > later.avg_income, false) AS is_above
    FROM ({{priced_vacancies}}) earlier JOIN ({{income_refresh}}) later USING (vac_id)
)
SELECT sal_currency, count(*) AS vacancy_count,
       avg(old_income) FILTER (old_income > 0) AS old_avg_income,
       avg(new_income) FILTER (new_income > 0) AS new_avg_income,
       count(*) FILTER (is_above AND NOT was_above) AS moved_above,
       count(*) FILTER (was_above AND NOT is_above) AS moved_below
FROM compared GROUP BY sal_currency
