WITH people AS (
    SELECT DISTINCT good_id, born,
           lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name
    FROM ballots
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
),
compared AS (
    SELECT x.good_id AS voter_id_a, y.good_id AS voter_id_b, x.name AS a, y.name AS b
    FROM people AS x JOIN people AS y ON x.born = y.born AND x.good_id < y.good_id
)
SELECT voter_id_a, voter_id_b, min(CAST(a <> b AS INTEGER)) AS distance
FROM compared
-- DuckDB's levenshtein counts bytes, so at most one edit of a code point is spelt out.
WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
    left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
    FOR i IN range(length(b) + 1)
])
GROUP BY voter_id_a, voter_id_b
