SELECT party, count(*) AS total_votes, count(*) / (SELECT count(*) FROM valid) * 100 AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, party NULLS LAST) = 1 AS is_winner
FROM valid
GROUP BY party
