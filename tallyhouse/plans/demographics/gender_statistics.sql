WITH counts AS (
    SELECT 'gender_percentages_by_state' AS table_name, state, gender, count(gender) AS count,
           CAST(sum(count(gender)) OVER (PARTITION BY state) AS BIGINT) AS total
    FROM leaves
    WHERE state IS NOT NULL
    GROUP BY state, gender
    UNION ALL
    SELECT 'gender_percentages_total', NULL, gender, count(gender),
           (SELECT count(gender) FROM leaves)
    FROM leaves
    GROUP BY gender
)
SELECT *, count / nullif(total, 0) * 100 AS percentage FROM counts
