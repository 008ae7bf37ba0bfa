WITH timed AS (
    SELECT voting_location, cast_at, party FROM ballots
    WHERE voting_location IS NOT NULL AND cast_at IS NOT NULL
),
spans AS (
    SELECT voting_location, count(*) OVER (PARTITION BY voting_location) AS ballots,
           cast_at AS peak_start,
           count(*) OVER (PARTITION BY voting_location ORDER BY epoch_us(cast_at)
                          RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING) AS peak_ballots
    FROM timed
),
peaks AS (
    SELECT * FROM spans
    QUALIFY row_number() OVER (PARTITION BY voting_location
                               ORDER BY peak_ballots DESC, peak_start) = 1
)
SELECT voting_location, ballots, peak_start, peak_ballots, max(in_span) AS peak_party_ballots
FROM (
    SELECT peaks.*, party, count(*) AS in_span
    FROM peaks JOIN timed USING (voting_location)
    WHERE cast_at >= peak_start AND cast_at < peak_start + INTERVAL 5 MINUTE
    GROUP BY ALL
)
GROUP BY ALL
