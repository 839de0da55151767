-- Shared: the enclosing query's "candidates" that pass the row constraints under its "rates".
SELECT * REPLACE (vac_name[:255] AS vac_name, vac_url[:255] AS vac_url,
                  address[:255] AS address, area_name[:200] AS area_name)
FROM candidates LEFT JOIN rates ON sal_currency = cur_code
WHERE vac_outid IS NOT NULL AND vac_name IS NOT NULL
  AND greatest(length(rtrim(vac_name, ' ')), length(rtrim(vac_url, ' ')), length(rtrim(address, ' '))) <= 255
  AND coalesce(length(rtrim(area_name, ' ')), 0) <= 200
  AND (sal_currency IS NULL OR cur_code IS NOT NULL)
