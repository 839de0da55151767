-- Shared: take-home roubles from the salary columns and cur_rate.
coalesce(sal_to, sal_from, 0) * (CASE WHEN sal_gross = false THEN 1 ELSE 0.87 END)::DOUBLE
    / coalesce(nullif(cur_rate, 0), 1)
