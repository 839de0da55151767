WITH texts AS (
    SELECT DISTINCT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, hash(text) AS version,
           regexp_extract_all(lower(text),
               '[^\x00-\x20[:punct:]\x{80}-\x{BF}\x{2000}-\x{203F}\x{3000}-\x{303F}]+') AS words
    FROM texts
), shingles AS (
    SELECT side, id, version, unnest(list_distinct(list_transform(
               range(1, greatest(len(words) - 4, 1) + 1),
               lambda place: array_to_string(words[place:place + 4], ' ')))) AS shingle
    FROM split WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, version AS item_version, shingle, count(*) OVER (PARTITION BY id, version) AS size
    FROM shingles WHERE side = 'item'
), hits AS (
    SELECT id, version, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE side = 'document'
    GROUP BY id, version, item_id, item_version, size HAVING containment >= 0.5
), found AS (
    SELECT id, version, count(*) AS n_items, max(containment) AS containment FROM hits GROUP BY ALL
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN found ON doc_id IS NOT DISTINCT FROM id AND hash(text) = version
