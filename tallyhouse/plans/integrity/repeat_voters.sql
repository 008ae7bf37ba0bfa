SELECT good_id AS voter_id, count(*) AS ballots, count(*) FILTER (is_valid) AS valid_votes,
       count(DISTINCT voting_time) AS voting_times, count(DISTINCT voting_location) AS locations,
       count(DISTINCT state) AS states, min(inserted_at) AS first_inserted_at,
       max(inserted_at) AS last_inserted_at
FROM ballots
WHERE good_id IS NOT NULL
GROUP BY good_id
HAVING count(*) > 1
