SELECT vote_id, inserted_at, cast_at AS voting_time, voter_id, first_name, last_name, street, city,
       state, zip_code, born AS birth_date, gender, voted AS voting_date, voting_location,
       election_type, election_year, is_valid, party
FROM ballots
