WITH members AS (
    SELECT 'gender' AS dimension, gender AS voter_group, state, party FROM valid
    UNION ALL SELECT 'age', age_band, state, party FROM valid
),
won AS (
    SELECT dimension, voter_group, state, party
    FROM members
    GROUP BY dimension, voter_group, state, party
    QUALIFY row_number() OVER (PARTITION BY dimension, voter_group, state
                               ORDER BY count(*) DESC, party NULLS LAST) = 1
)
SELECT dimension, voter_group, party, count(*) AS states_won,
       CAST(sum(electors) AS BIGINT) AS electors
FROM won JOIN state_electors USING (state)
GROUP BY ALL
