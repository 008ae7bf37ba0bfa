WITH recounted AS (
    SELECT state, party, count(*) AS votes,
           CAST(sum(count(*)) OVER (PARTITION BY state) AS BIGINT) AS total_votes
    FROM merged
    WHERE vote_valid = 'Yes' AND state IS NOT NULL
    GROUP BY state, party
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, party NULLS LAST) = 1
)
SELECT state,
       b.party AS party_before, coalesce(b.votes, 0) AS votes_before,
       coalesce(b.total_votes, 0) AS total_before,
       a.party AS party_after, coalesce(a.votes, 0) AS votes_after,
       coalesce(a.total_votes, 0) AS total_after,
       b.party IS DISTINCT FROM a.party AS flipped
FROM winners AS b FULL JOIN recounted AS a USING (state)
