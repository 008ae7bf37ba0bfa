-- The terms that every SQL definition may use.
WITH RECURSIVE leaves AS (
    SELECT vote_id, inserted_at, voting_time, voter.voter_id, voter.first_name, voter.last_name,
           voter.address.street, voter.address.city, voter.address.state, voter.address.zip_code,
           voter.birth_date, voter.gender, vote.voting_date, vote.voting_location,
           vote.election.type AS election_type, vote.election.year AS election_year,
           vote.vote_valid, vote.voting_choice.party
    FROM votes
),
typed AS (
    SELECT *,
           coalesce(vote_valid = 'Yes', false) AS is_valid,
           CASE WHEN regexp_full_match(voter_id, '[0-9]{1,9}') THEN voter_id END AS good_id,
           CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
                THEN try_cast(birth_date AS DATE) END AS born,
           CASE WHEN regexp_full_match(voting_date, '\d{4}-\d\d-\d\d') AND voting_date >= '0001'
                THEN try_cast(voting_date AS DATE) END AS voted,
           CASE WHEN regexp_full_match(voting_time,
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}')
                     AND voting_time >= '0001'
                THEN try_cast(voting_time AS TIMESTAMP) END AS cast_at,
           CAST(trunc((voted - born) / 365) AS INTEGER) AS age
    FROM leaves
),
ballots AS (
    SELECT *,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+'
                WHEN age >= 45 THEN '45-64' WHEN age >= 30 THEN '30-44'
                WHEN age >= 18 THEN '18-29' ELSE 'under 18' END AS age_band
    FROM typed
),
valid AS (SELECT * FROM ballots WHERE is_valid),
tally AS (SELECT state, party, count(*) AS votes FROM valid GROUP BY ALL),
ranked AS (
    SELECT *,
           CAST(sum(votes) OVER (PARTITION BY state) AS BIGINT) AS total_votes,
           row_number() OVER (PARTITION BY state ORDER BY votes DESC, party NULLS LAST) AS place
    FROM tally
),
winners AS (
    SELECT state, party, votes, total_votes, votes / total_votes * 100 AS percentage
    FROM ranked
    WHERE place = 1 AND state IS NOT NULL
),
standings AS (
    SELECT party AS final_party, CAST(sum(electors) AS BIGINT) AS electors
    FROM winners JOIN state_electors USING (state)
    GROUP BY party
),
awards AS (
    SELECT state, electors, votes AS max_votes, count(*) AS winners,
           CASE WHEN count(*) = 1 THEN min(party)
                ELSE (SELECT party FROM valid GROUP BY party
                      ORDER BY count(*) DESC, party NULLS LAST LIMIT 1) END AS final_party
    FROM (SELECT * FROM tally QUALIFY votes = max(votes) OVER (PARTITION BY state))
    JOIN state_electors USING (state)
    GROUP BY state, electors, votes
),
objects AS (
    SELECT message_id, batch_id,
           CASE WHEN json_valid(payload) AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
                THEN payload END AS doc
    FROM (SELECT DISTINCT * FROM vote_feed)
),
messages AS (
    SELECT *,
           doc IS NOT NULL AND list_has_all(
               ['OBJECT', 'NULL'],
               json_type(doc, ['$.voter', '$.voter.address', '$.vote', '$.vote.election',
                               '$.vote.voting_choice'])) AS is_readable
    FROM objects
),
changes AS (
    SELECT DISTINCT change_id, vote_id, changed_at, op, voter.voter_id, voter.address.state,
           vote.voting_choice.party, vote.vote_valid
    FROM vote_changes
    WHERE op IN ('insert', 'replace', 'delete')
),
merged AS (
    SELECT vote_id, change_id, voter_id, state, party, vote_valid
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
    UNION ALL
    SELECT vote_id, NULL, voter_id, state, party, vote_valid
    FROM leaves ANTI JOIN changes USING (vote_id)
)
