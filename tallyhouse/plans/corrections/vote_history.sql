WITH versions AS (
    SELECT vote_id,
           row_number() OVER (PARTITION BY vote_id ORDER BY changed_at, change_id) AS version,
           change_id, op, changed_at AS valid_from, state, party, vote_valid
    FROM changes
    UNION ALL
    SELECT vote_id, 0, NULL, 'stored', inserted_at, state, party, vote_valid
    FROM leaves SEMI JOIN changes USING (vote_id)
)
SELECT vote_id, CAST(version AS INTEGER) AS version, change_id, op, valid_from,
       lead(valid_from) OVER (PARTITION BY vote_id ORDER BY version) AS valid_to,
       CASE WHEN op <> 'delete' THEN state END AS state,
       CASE WHEN op <> 'delete' THEN party END AS party,
       CASE WHEN op <> 'delete' THEN vote_valid END AS vote_valid
FROM versions
