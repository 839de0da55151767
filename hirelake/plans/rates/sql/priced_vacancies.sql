-- Shared: the vacancies with their income at the stored rates.
SELECT vacancies.*, {{income_formula}} AS income
FROM vacancies LEFT JOIN exchange_rate ON sal_currency = cur_code
