-- The count of every party of the state after every single vote.
WITH counts AS (
    SELECT vote_id, state, inserted_at, t.party, row_number() OVER so_far AS votes_counted,
           sum(CAST(v.party = t.party AS INTEGER)) OVER so_far AS running
    FROM valid AS v JOIN tally AS t USING (state)
    WHERE v.party IS NOT NULL AND t.party IS NOT NULL
    WINDOW so_far AS (PARTITION BY state, t.party ORDER BY inserted_at, vote_id)
),
leaders AS (
    SELECT * FROM counts
    QUALIFY count(*) OVER (PARTITION BY vote_id ORDER BY running DESC) = 1
)
SELECT vote_id, state, inserted_at, party,
       lag(party) OVER (PARTITION BY state ORDER BY votes_counted) AS previous_party, votes_counted
FROM leaders
QUALIFY party IS DISTINCT FROM previous_party
