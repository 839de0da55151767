WITH names AS (
    SELECT name, count(*) AS holders FROM ({{named_employers}}) WHERE length(name) >= 5 GROUP BY name
), cuts AS (
    SELECT name, holders, left(name, gap - 1) AS head, substr(name, gap + 1) AS tail
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS gap FROM names)
), pairs AS (
    SELECT a.name AS one, b.name AS other FROM cuts a JOIN cuts b USING (head, tail)
    UNION
    SELECT a.name, b.name FROM cuts a JOIN names b ON b.name = head || tail
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.holders AS employers_a, b.holders AS employers_b
FROM pairs JOIN names a ON a.name = least(one, other) JOIN names b ON b.name = greatest(one, other)
WHERE one <> other
