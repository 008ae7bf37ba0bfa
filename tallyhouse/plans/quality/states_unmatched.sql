SELECT *
FROM (
    SELECT state,
           (SELECT count(*) FROM valid AS v WHERE v.state IS NOT DISTINCT FROM s.state)
               AS valid_votes,
           (SELECT electors FROM state_electors AS e WHERE e.state = s.state) AS electors,
           EXISTS (SELECT 1 FROM state_lookup WHERE name = s.state) AS on_map
    FROM (SELECT state FROM valid
          UNION SELECT state FROM state_electors
          UNION SELECT name FROM state_lookup) AS s
)
WHERE valid_votes = 0 OR electors IS NULL OR NOT on_map
