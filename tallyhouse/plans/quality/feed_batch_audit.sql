WITH judged AS (
    SELECT batch_id, is_readable,
           is_readable AND EXISTS (
               SELECT 1 FROM leaves WHERE voter_id = sent_id AND voting_time = sent_time
           ) AS is_stored
    FROM (SELECT *, doc ->> '$.voter.voter_id' AS sent_id, doc ->> '$.voting_time' AS sent_time
          FROM messages)
)
SELECT batch_id, deliveries, count(*) AS messages, count(*) FILTER (NOT is_readable) AS unreadable,
       count(*) FILTER (is_stored) AS already_stored,
       count(*) FILTER (is_readable AND NOT is_stored) AS new_messages
FROM judged
JOIN (SELECT batch_id, count(*) AS deliveries FROM vote_feed GROUP BY batch_id) USING (batch_id)
GROUP BY batch_id, deliveries
