WITH counts AS (
    SELECT 'zip' AS area_level, state, city, zip_code, party, count(*) AS votes
    FROM valid GROUP BY ALL
    UNION ALL SELECT 'city', state, city, NULL, party, count(*) FROM valid GROUP BY ALL
    UNION ALL SELECT 'state', state, NULL, NULL, party, count(*) FROM valid GROUP BY ALL
    UNION ALL SELECT 'nation', NULL, NULL, NULL, party, count(*) FROM valid GROUP BY ALL
)
SELECT *, CAST(sum(votes) OVER area AS BIGINT) AS total_votes,
       votes / sum(votes) OVER area * 100 AS percentage, votes = max(votes) OVER area AS is_leading
FROM counts
WINDOW area AS (PARTITION BY area_level, state, city, zip_code)
