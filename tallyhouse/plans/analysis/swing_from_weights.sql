SELECT *, (observed_share - expected_share) * 100 AS swing,
       least(observed_share, expected_share) < 0.5
           AND greatest(observed_share, expected_share) > 0.5 AS flipped
FROM (
    SELECT state, count(*) AS two_party_votes,
           count(*) FILTER (party = 'Republican') / count(*) AS observed_share,
           coalesce(w0, 0.5) AS expected_share
    FROM valid LEFT JOIN state_weights USING (state)
    WHERE state IS NOT NULL AND party IN ('Republican', 'Democrat')
    GROUP BY state, w0
)
