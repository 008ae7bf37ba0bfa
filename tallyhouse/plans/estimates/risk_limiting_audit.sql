WITH pulled AS (
    SELECT state, party,
           row_number() OVER (PARTITION BY state ORDER BY sha256('42:' || vote_id)) AS size
    FROM valid SEMI JOIN state_electors USING (state)
),
evidence AS (
    SELECT pulled.state, winners.party AS winner, winners.total_votes, size,
           sum(CASE WHEN pulled.party IS NOT DISTINCT FROM winners.party
                    THEN ln(2 * winners.votes / (winners.votes + coalesce(rival.votes, 0)))
                    WHEN pulled.party IS NOT DISTINCT FROM rival.party
                    THEN ln(2 * rival.votes / (winners.votes + rival.votes))
                    ELSE 0 END) OVER (PARTITION BY pulled.state, place ORDER BY size) AS so_far
    FROM pulled
    JOIN winners USING (state)
    LEFT JOIN ranked rival ON rival.state = pulled.state AND place > 1
),
risks AS (
    SELECT state, winner, total_votes, size, exp(-min(so_far)) AS risk FROM evidence GROUP BY ALL
)
SELECT state, winner, total_votes AS valid_votes, size AS ballots_to_check,
       CASE WHEN size = total_votes THEN 0 ELSE risk END AS risk,
       size = total_votes AS full_recount
FROM risks
WHERE risk <= 0.05 OR size = total_votes
QUALIFY row_number() OVER (PARTITION BY state ORDER BY size) = 1
