SELECT *, CAST(rank() OVER (ORDER BY margin_percentage) AS INTEGER) AS closeness
FROM (
    SELECT w.state, w.party AS winner, w.votes AS winner_votes, r.party AS runner_up,
           coalesce(r.votes, 0) AS runner_up_votes, w.total_votes,
           (w.votes - coalesce(r.votes, 0)) / w.total_votes * 100 AS margin_percentage
    FROM winners AS w LEFT JOIN ranked AS r ON r.state = w.state AND r.place = 2
)
