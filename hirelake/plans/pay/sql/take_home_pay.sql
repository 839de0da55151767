SELECT vac_id, sal_currency, TRY_CAST(trunc(base - base * 0.13::DOUBLE) AS BIGINT) AS take_home
FROM (SELECT *, coalesce(nullif(sal_to, 0), sal_from, 0) AS base FROM vacancies)
