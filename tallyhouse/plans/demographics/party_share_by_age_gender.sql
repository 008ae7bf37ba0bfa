WITH counts AS (
    SELECT grouping(state) = 0 AS by_state, grouping(age_band) = 0 AS by_age,
           grouping(gender) = 0 AS by_gender, state, age_band, gender, party, count(*) AS votes
    FROM valid
    GROUP BY party, CUBE (state, age_band, gender)
)
SELECT *, CAST(sum(votes) OVER area AS BIGINT) AS total_votes,
       votes / sum(votes) OVER area * 100 AS percentage
FROM counts
WINDOW area AS (PARTITION BY by_state, by_age, by_gender, state, age_band, gender)
