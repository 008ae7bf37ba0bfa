SELECT 'avg_age_by_state_and_party' AS table_name, state, party, avg(age) AS average_age
FROM ballots
GROUP BY state, party
UNION ALL SELECT 'national_avg_age', NULL, NULL, avg(age) FROM ballots
UNION ALL SELECT 'avg_age_all_voters', NULL, NULL, avg(age) FROM ballots
