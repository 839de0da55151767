WITH offers AS (
    SELECT vac_id, employer_id, area_name, sal_currency, list_min(bounds) AS low, list_max(bounds) AS high
    FROM (SELECT *, list_filter([sal_from, sal_to], lambda bound: bound > 0) AS bounds FROM vacancies)
    WHERE len(bounds) > 0 AND employer_id IS NOT NULL AND area_name IS NOT NULL AND sal_currency IS NOT NULL
)
SELECT own.vac_id,
       count(*) FILTER (other.employer_id <> own.employer_id AND other.low <= own.high AND other.high >= own.low)
           AS overlapping,
       count(*) FILTER (other.employer_id <> own.employer_id AND other.low > own.high) AS higher
FROM offers own JOIN offers other USING (area_name, sal_currency)
GROUP BY own.vac_id
