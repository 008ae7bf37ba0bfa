SELECT state, party, count(*) AS ages, min(age) AS min_age, quantile_cont(age, 0.25) AS q1,
       quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, max(age) AS max_age
FROM ballots
WHERE age IS NOT NULL
GROUP BY state, party
