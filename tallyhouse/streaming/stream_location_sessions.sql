WITH instants AS (
    SELECT voting_location, inserted_at, count(*) AS ballots,
           coalesce(inserted_at > INTERVAL 60 MINUTE
                    + lag(inserted_at) OVER (PARTITION BY voting_location ORDER BY inserted_at),
                    true) AS opens
    FROM leaves
    WHERE voting_location IS NOT NULL
    GROUP BY voting_location, inserted_at
)
SELECT voting_location, session_start, max(inserted_at) AS session_end,
       CAST(sum(ballots) AS BIGINT) AS ballots
FROM (
    SELECT *, max(inserted_at) FILTER (opens)
              OVER (PARTITION BY voting_location ORDER BY inserted_at) AS session_start
    FROM instants
)
GROUP BY voting_location, session_start
