WITH paths AS (
    SELECT *
    FROM unnest([
        'voting_time', 'voter.voter_id', 'voter.first_name', 'voter.last_name',
        'voter.address.street', 'voter.address.city', 'voter.address.state',
        'voter.address.zip_code', 'voter.birth_date', 'voter.gender', 'vote.voting_date',
        'vote.voting_location', 'vote.election.type', 'vote.election.year', 'vote.vote_valid',
        'vote.voting_choice.party'
    ]) WITH ORDINALITY AS named (path, field)
),
cells AS (
    SELECT unnest(range(1, 17)) AS field,
           unnest([voting_time, voter_id, first_name, last_name, street, city, state, zip_code,
                   birth_date, gender, voting_date, voting_location, election_type, election_year,
                   vote_valid, party]) AS value
    FROM leaves
),
tops AS (
    SELECT field, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) = 1
)
SELECT path, count(cells.field) - count(value) AS null_values,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_values,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
       top_value, coalesce(top_count, 0) AS top_count
FROM paths
LEFT JOIN cells ON cells.field = paths.field
LEFT JOIN tops ON tops.field = paths.field
GROUP BY path, top_value, top_count
