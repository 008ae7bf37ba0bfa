SELECT state, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS ballots
FROM (
    SELECT state,
           time_bucket(INTERVAL 15 MINUTE, cast_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ballots
    WHERE inserted_at <= cast_at + INTERVAL 2 HOUR
)
GROUP BY state, window_start
