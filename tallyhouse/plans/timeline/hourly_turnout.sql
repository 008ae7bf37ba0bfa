SELECT *, cumulative_ballots / sum(ballots) OVER (PARTITION BY state) * 100 AS cumulative_percentage
FROM (
    SELECT state, date_trunc('hour', cast_at) AS hour_start, count(*) AS ballots,
           count(*) FILTER (is_valid) AS valid_votes,
           CAST(sum(count(*)) OVER (PARTITION BY state ORDER BY date_trunc('hour', cast_at))
                AS BIGINT) AS cumulative_ballots
    FROM ballots
    WHERE state IS NOT NULL AND cast_at IS NOT NULL
    GROUP BY 1, 2
)
