WITH spellings AS (SELECT state AS raw_state, count(*) AS ballots FROM leaves GROUP BY state),
compared AS (
    SELECT raw_state, name, lower(trim(raw_state, ' ')) AS a, lower(trim(name, ' ')) AS b,
           lower(trim(abbrev, ' ')) AS short
    FROM spellings, state_lookup
),
hits AS (
    SELECT raw_state, name, 1 AS rank, 'exact' AS rule FROM compared WHERE raw_state = name
    UNION ALL SELECT raw_state, name, 2, 'folded' FROM compared WHERE a = b
    UNION ALL SELECT raw_state, name, 3, 'abbrev' FROM compared WHERE a = short
    UNION ALL SELECT raw_state, name, 4, 'typo' FROM compared
    -- DuckDB's levenshtein counts bytes, so one edit of a code point is spelt out.
    WHERE a <> b AND list_bool_or([
        left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
        FOR i IN range(length(b) + 1)
    ])
),
chosen AS (
    SELECT raw_state, min(name) AS state, rule
    FROM hits
    GROUP BY raw_state, rank, rule
    HAVING count(*) = 1
    QUALIFY rank = min(rank) OVER (PARTITION BY raw_state)
)
SELECT raw_state, state, coalesce(rule, 'none') AS matched_by, ballots
FROM spellings LEFT JOIN chosen USING (raw_state)
