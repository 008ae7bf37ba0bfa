SELECT vote_id, age FROM ballots
