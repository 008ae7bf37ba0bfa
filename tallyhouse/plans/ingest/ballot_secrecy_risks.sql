SELECT state, voting_location, min(named) AS party, count(named) AS ballots,
       count(*) AS all_ballots
FROM (SELECT *, CASE WHEN trim(party, ' ') <> '' THEN party END AS named FROM leaves)
GROUP BY state, voting_location
HAVING count(DISTINCT named) = 1
