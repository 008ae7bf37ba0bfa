-- The count of every party of the state after every single ballot.
WITH counts AS (
    SELECT vote_id, state, inserted_at, t.party, row_number() OVER so_far AS ballots_counted,
           sum(CAST(is_valid AND b.party IS NOT DISTINCT FROM t.party AS INTEGER)) OVER so_far
               AS running
    FROM ballots AS b JOIN tally AS t USING (state)
    WINDOW so_far AS (PARTITION BY state, t.party ORDER BY inserted_at, vote_id)
),
leads AS (
    SELECT *, running - lead(running, 1, 0) OVER best_first AS ahead
    FROM counts
    WINDOW best_first AS (PARTITION BY vote_id ORDER BY running DESC, party)
    QUALIFY row_number() OVER best_first = 1
),
states AS (SELECT state, count(*) AS ballots FROM leaves WHERE state IS NOT NULL GROUP BY state)
SELECT s.state, ballots, party, vote_id, inserted_at AS decided_at, ballots_counted
FROM states AS s LEFT JOIN leads AS l ON l.state = s.state AND ahead + ballots_counted > ballots
QUALIFY row_number() OVER (PARTITION BY s.state ORDER BY ballots_counted) = 1
