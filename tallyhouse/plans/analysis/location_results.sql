WITH places AS (
    SELECT voting_location, count(*) AS ballots, count(DISTINCT voter_id) AS voters,
           count(*) FILTER (is_valid) AS valid_votes
    FROM ballots
    WHERE voting_location IS NOT NULL
    GROUP BY voting_location
),
won AS (
    SELECT voting_location, party, count(*) AS votes
    FROM valid
    GROUP BY voting_location, party
    QUALIFY row_number() OVER (PARTITION BY voting_location
                               ORDER BY count(*) DESC, party NULLS LAST) = 1
)
SELECT places.*, (ballots - valid_votes) / ballots * 100 AS invalid_percentage, party,
       coalesce(won.votes, 0) AS votes, won.votes / valid_votes * 100 AS percentage
FROM places LEFT JOIN won USING (voting_location)
