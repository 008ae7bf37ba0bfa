WITH counted AS (
    SELECT state, party, 0 AS added FROM valid
    UNION ALL
    SELECT doc ->> '$.voter.address.state', doc ->> '$.vote.voting_choice.party', 1
    FROM objects
    WHERE (doc ->> '$.vote.vote_valid') = 'Yes'
)
SELECT state, party, count(*) AS votes,
       CAST(sum(count(*)) OVER in_state AS BIGINT) AS total_votes,
       count(*) / sum(count(*)) OVER in_state * 100 AS percentage,
       CAST(sum(sum(added)) OVER in_state AS BIGINT) AS added_votes
FROM counted
WHERE state IS NOT NULL
GROUP BY state, party
WINDOW in_state AS (PARTITION BY state)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, party NULLS LAST) = 1
