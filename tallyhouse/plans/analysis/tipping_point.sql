WITH margins AS (
    SELECT state, leader, electors,
           (coalesce(max(votes) FILTER (party IS NOT DISTINCT FROM leader), 0)
            - coalesce(max(votes) FILTER (party IS DISTINCT FROM leader), 0))
           / sum(votes) * 100 AS margin_percentage
    FROM tally JOIN state_electors USING (state),
         (SELECT final_party AS leader FROM standings
          ORDER BY electors DESC, final_party NULLS LAST LIMIT 1)
    GROUP BY ALL
),
lined_up AS (
    SELECT *, CAST(row_number() OVER best_first AS INTEGER) AS position,
           CAST(sum(electors) OVER best_first AS BIGINT) AS cumulative_electors
    FROM margins
    WINDOW best_first AS (ORDER BY margin_percentage DESC, state)
)
SELECT *,
       position IS NOT DISTINCT FROM (
           SELECT min(position) FROM lined_up
           WHERE cumulative_electors > (SELECT sum(electors) / 2 FROM state_electors)
       ) AS is_tipping
FROM lined_up
