SELECT vote_id, first(vote_id) OVER (same ORDER BY inserted_at, vote_id) AS kept_vote_id,
       count(*) OVER same AS copies
FROM leaves
WINDOW same AS (
    PARTITION BY voting_time, voter_id, first_name, last_name, street, city, state, zip_code,
                 birth_date, gender, voting_date, voting_location, election_type, election_year,
                 vote_valid, party
)
QUALIFY vote_id <> kept_vote_id
