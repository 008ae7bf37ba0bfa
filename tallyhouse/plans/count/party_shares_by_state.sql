SELECT state, party, votes, total_votes, votes / total_votes * 100 AS percentage,
       CAST(rank() OVER (PARTITION BY state ORDER BY votes DESC) AS INTEGER) AS place
FROM ranked
