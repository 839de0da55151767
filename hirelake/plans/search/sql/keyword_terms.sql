-- Shared: the distinct terms of each saved keyword search, with their LIKE pattern.
SELECT DISTINCT search_id, term, '%' || term || '%' AS pattern
FROM (SELECT search_id, unnest(string_split(lower(query_text), '+')) AS term
      FROM saved_searches WHERE kind = 'keywords')
