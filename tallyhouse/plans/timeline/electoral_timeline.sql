WITH hours AS (
    SELECT DISTINCT date_trunc('hour', inserted_at) + INTERVAL 1 HOUR AS as_of FROM leaves
),
led AS (
    SELECT as_of, state, party
    FROM hours JOIN valid ON inserted_at < as_of
    GROUP BY as_of, state, party
    QUALIFY row_number() OVER (PARTITION BY as_of, state
                               ORDER BY count(*) DESC, party NULLS LAST) = 1
)
SELECT as_of, party, count(*) AS states_led, CAST(sum(electors) AS BIGINT) AS electors
FROM led JOIN state_electors USING (state)
GROUP BY as_of, party
