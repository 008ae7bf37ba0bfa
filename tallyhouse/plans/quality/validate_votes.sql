SELECT *
FROM (
    SELECT vote_id,
           unnest([
               CASE WHEN good_id IS NULL THEN 'voter_id' END,
               CASE WHEN electors IS NULL THEN 'state' END,
               CASE WHEN coalesce(party, '') = '' THEN 'party' END,
               CASE WHEN coalesce(vote_valid, '') NOT IN ('Yes', 'No') THEN 'vote_valid' END,
               CASE WHEN born IS NULL THEN 'birth_date' END,
               CASE WHEN voted IS NULL THEN 'voting_date' END,
               CASE WHEN cast_at IS NULL THEN 'voting_time' END,
               CASE WHEN voted - born < 18 * 365 THEN 'underage' END
           ]) AS problem
    FROM ballots LEFT JOIN state_electors USING (state)
)
WHERE problem IS NOT NULL
