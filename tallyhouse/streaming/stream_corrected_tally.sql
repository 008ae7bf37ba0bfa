SELECT state, party, count(*) AS votes FROM merged WHERE vote_valid = 'Yes' GROUP BY state, party
