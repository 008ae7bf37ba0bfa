SELECT 'election_results' AS table_name, count(*) AS row_count FROM winners
UNION ALL SELECT 'map_table', count(*) FROM winners
UNION ALL SELECT 'election_results_out', count(*) FROM standings
UNION ALL SELECT 'avg_age_by_state_and_party', count(DISTINCT (state, party)) FROM leaves
UNION ALL SELECT 'gender_percentages_by_state', count(DISTINCT (state, gender))
          FROM leaves WHERE state IS NOT NULL
UNION ALL SELECT 'gender_percentages_total', count(DISTINCT [gender]) FROM leaves
UNION ALL SELECT unnest(['national_avg_age', 'avg_age_all_voters', 'outbox']), 1
