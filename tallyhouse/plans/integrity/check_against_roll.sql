SELECT vote_id, v.voter_id, v.state,
       CASE WHEN good_id IS NULL THEN 'bad_id'
            WHEN count(registration_id) = 0 THEN 'unregistered'
            WHEN count(*) FILTER (status = 'active') = 0 THEN 'inactive'
            WHEN count(*) FILTER (status = 'active' AND r.state = v.state) = 0 THEN 'other_state'
            ELSE 'other_birth_date' END AS finding
FROM valid v LEFT JOIN voter_roll r ON r.voter_id = good_id
GROUP BY vote_id, v.voter_id, v.state, good_id
HAVING count(*) FILTER (status = 'active' AND r.state = v.state AND r.birth_date = v.birth_date) = 0
