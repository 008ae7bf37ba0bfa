SELECT state, voting_location, vote_valid, party, count(*) AS ballots FROM leaves GROUP BY ALL
