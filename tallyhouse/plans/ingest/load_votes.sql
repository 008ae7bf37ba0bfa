SELECT message_id, CASE WHEN doc IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       doc ->> '$.voting_time' AS voting_time,
       doc ->> '$.voter.voter_id' AS voter_id,
       doc ->> '$.voter.first_name' AS first_name,
       doc ->> '$.voter.last_name' AS last_name,
       doc ->> '$.voter.address.street' AS street,
       doc ->> '$.voter.address.city' AS city,
       doc ->> '$.voter.address.state' AS state,
       doc ->> '$.voter.address.zip_code' AS zip_code,
       doc ->> '$.voter.birth_date' AS birth_date,
       doc ->> '$.voter.gender' AS gender,
       doc ->> '$.vote.voting_date' AS voting_date,
       doc ->> '$.vote.voting_location' AS voting_location,
       doc ->> '$.vote.election.type' AS election_type,
       doc ->> '$.vote.election.year' AS election_year,
       doc ->> '$.vote.vote_valid' AS vote_valid,
       doc ->> '$.vote.voting_choice.party' AS party
FROM (SELECT message_id, CASE WHEN is_readable THEN doc END AS doc FROM messages)
