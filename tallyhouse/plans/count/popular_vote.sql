SELECT party, count(*) AS states_won, CAST(sum(votes) AS BIGINT) AS total_votes,
       row_number() OVER (ORDER BY sum(votes) DESC, party NULLS LAST) = 1 AS is_winner
FROM winners JOIN state_electors USING (state)
GROUP BY party
