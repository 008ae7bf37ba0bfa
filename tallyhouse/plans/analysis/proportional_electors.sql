SELECT state, party, votes,
       whole + CAST(
           row_number() OVER (PARTITION BY state ORDER BY rest DESC, votes DESC, party NULLS LAST)
           <= seats - sum(whole) OVER (PARTITION BY state) AS BIGINT) AS electors
FROM (
    SELECT state, party, votes, electors AS seats, votes * electors // total_votes AS whole,
           votes * electors % total_votes AS rest
    FROM ranked JOIN state_electors USING (state)
    WHERE electors > 0
)
