WITH rate_days AS (
    SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS rate_day FROM rate_pages
), quotes AS (
    SELECT cur_code, cur_rate, (fetched_at AT TIME ZONE 'UTC')::DATE AS since, turn FROM ({{rate_entries}})
    UNION ALL
    SELECT cur_code, cur_rate, '-infinity'::DATE, 0 FROM exchange_rate
), daily AS (
    SELECT rate_day, cur_code, cur_rate FROM rate_days JOIN quotes ON since <= rate_day
    QUALIFY turn = max(turn) OVER (PARTITION BY rate_day, cur_code)
), incomes AS (
    SELECT rate_days.rate_day, {{income_formula}} AS income
    FROM rate_days CROSS JOIN vacancies
    LEFT JOIN daily ON daily.rate_day = rate_days.rate_day AND cur_code = sal_currency
), paid AS (
    SELECT *, avg(income) OVER (PARTITION BY rate_day) AS mean FROM incomes WHERE income > 0
)
SELECT rate_day, max(mean) AS avg_income, count(*) FILTER (income > mean) AS above_count
FROM rate_days LEFT JOIN paid USING (rate_day) GROUP BY rate_day
