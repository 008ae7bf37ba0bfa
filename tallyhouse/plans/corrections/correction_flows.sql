SELECT CASE WHEN stored.vote_id IS NULL THEN 'absent'
            WHEN stored.vote_valid = 'Yes' THEN 'counted' ELSE 'not counted' END AS status_before,
       stored.party AS party_before,
       CASE WHEN merged.vote_id IS NULL THEN 'absent'
            WHEN merged.vote_valid = 'Yes' THEN 'counted' ELSE 'not counted' END AS status_after,
       merged.party AS party_after,
       count(*) AS ballots,
       count(*) FILTER (stored.vote_id = merged.vote_id
                        AND stored.state IS DISTINCT FROM merged.state) AS moved
FROM (SELECT DISTINCT vote_id FROM changes) changed
LEFT JOIN leaves AS stored ON stored.vote_id = changed.vote_id
LEFT JOIN merged ON merged.vote_id = changed.vote_id
GROUP BY ALL
