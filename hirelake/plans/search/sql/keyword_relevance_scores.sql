WITH texts AS (
    SELECT vac_id, regexp_extract_all(lower(concat_ws(' ', vac_name, vac_requirements)), '[\p{L}\p{Nd}]+') AS words
    FROM vacancies
), uses AS (
    SELECT vac_id, size, count(*)::DOUBLE AS f, (count(*) OVER (PARTITION BY word))::DOUBLE AS d
    FROM (SELECT vac_id, len(words) AS size, unnest(words) AS word FROM texts)
    WHERE word IN ('программист', 'разработчик', 'python')
    GROUP BY vac_id, size, word
)
SELECT vac_id, count(*)::INT AS matched_words,
       sum(ln(1 + (total - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM uses, (SELECT count(*) AS total, avg(len(words)) AS mean_size FROM texts)
GROUP BY vac_id
