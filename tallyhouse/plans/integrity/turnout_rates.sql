SELECT CASE grouping(state, voting_location) WHEN 0 THEN 'place' WHEN 1 THEN 'state'
            ELSE 'nation' END AS area_level,
       state, voting_location, count(*) AS registered, count(good_id) AS voted,
       count(good_id) / count(*) * 100 AS turnout_percentage
FROM voter_roll LEFT JOIN (SELECT DISTINCT good_id FROM ballots) ON good_id = voter_id
WHERE status = 'active'
GROUP BY ROLLUP (state, voting_location)
HAVING count(*) > 0
