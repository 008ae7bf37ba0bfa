WITH contests AS (
    SELECT election_type, election_year, state, party, count(*) AS votes,
           row_number() OVER (PARTITION BY election_type, election_year, state
                              ORDER BY count(*) DESC, party NULLS LAST) = 1 AS won
    FROM valid
    GROUP BY election_type, election_year, state, party
)
SELECT election_type, election_year, party, CAST(sum(votes) AS BIGINT) AS votes,
       count(e.state) AS states_won, CAST(coalesce(sum(electors), 0) AS BIGINT) AS electors
FROM contests AS c LEFT JOIN state_electors AS e ON e.state = c.state AND won
GROUP BY ALL
