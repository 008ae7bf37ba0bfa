SELECT batch_id, count(*) FILTER (is_readable) AS loaded,
       count(*) FILTER (NOT is_readable) AS quarantined,
       count(*) FILTER (is_readable AND (doc ->> '$.vote.vote_valid') = 'Yes') AS valid_votes
FROM messages
GROUP BY batch_id
