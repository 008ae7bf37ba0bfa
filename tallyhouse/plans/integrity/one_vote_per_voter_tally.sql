SELECT state, party, count(*) AS votes, count(*) FILTER (kept) AS kept_votes,
       count(*) FILTER (NOT kept) AS removed_votes
FROM (
    SELECT state, party,
           good_id IS NULL
           OR row_number() OVER (PARTITION BY good_id ORDER BY inserted_at, vote_id) = 1 AS kept
    FROM valid
)
GROUP BY state, party
