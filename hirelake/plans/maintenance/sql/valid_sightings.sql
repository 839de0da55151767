-- Shared: the feed rows, each once, that pass every constraint but the one on URLs.
WITH candidates AS (
    SELECT DISTINCT ON (feed_id) * FROM vacancy_feed
    WHERE employer_id IS NULL OR employer_id IN (SELECT employer_id FROM employers)
), rates AS (SELECT * FROM exchange_rate)
{{valid_candidates}}
