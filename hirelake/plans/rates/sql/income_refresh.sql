WITH repriced AS (
    SELECT vac_id, sal_currency, {{income_formula}} AS income
    FROM vacancies LEFT JOIN ({{exchange_rate_refresh}}) ON sal_currency = cur_code
)
SELECT *, (SELECT avg(income) FROM repriced WHERE income > 0) AS avg_income FROM repriced
