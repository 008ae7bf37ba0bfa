WITH places AS (
    SELECT state, voting_location, count(*) AS valid_votes, w.party,
           count(*) FILTER (v.party IS NOT DISTINCT FROM w.party) / count(*) AS share
    FROM valid AS v JOIN winners AS w USING (state)
    WHERE voting_location IS NOT NULL
    GROUP BY state, voting_location, w.party
    HAVING count(*) >= 20
),
centred AS (SELECT *, median(share) OVER (PARTITION BY state) AS median_share FROM places)
SELECT *,
       (share - median_share)
       / nullif(median(abs(share - median_share)) OVER (PARTITION BY state), 0) AS score
FROM centred
