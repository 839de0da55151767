WITH searches AS (
    SELECT search_id, string_split(query_text, '+') AS terms
    FROM saved_searches WHERE kind = 'groups' AND query_text IS NOT NULL
), judged AS (
    SELECT search_id, plain_text IS NULL AS missing,
           list_transform(terms, lambda term: list_bool_and(
               list_transform(string_split(term, '*'), lambda piece: contains(plain_text, piece)))) AS held
    FROM searches, ({{strip_html}})
)
SELECT search_id, count(*) FILTER (missing OR list_bool_and(held)) AS all_count,
       count(*) FILTER (list_bool_or(held)) AS any_count
FROM searches LEFT JOIN judged USING (search_id) GROUP BY search_id
