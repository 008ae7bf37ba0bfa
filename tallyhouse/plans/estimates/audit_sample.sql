SELECT vote_id, state, party, ticket,
       CAST(row_number() OVER (PARTITION BY state ORDER BY ticket) AS INTEGER) AS draw_number,
       count(*) OVER (PARTITION BY state) / least(count(*) OVER (PARTITION BY state), 60) AS weight
FROM (SELECT *, sha256('42:' || vote_id) AS ticket FROM valid)
SEMI JOIN state_electors USING (state)
QUALIFY draw_number <= 60
