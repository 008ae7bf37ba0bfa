SELECT vote_id, voter_id, first(vote_id) OVER so_far AS first_vote_id,
       (epoch_us(inserted_at) - epoch_us(first(inserted_at) OVER so_far)) // 1000000
           AS seconds_later,
       state IS DISTINCT FROM first(state) OVER so_far AS other_state
FROM valid
WHERE good_id IS NOT NULL
WINDOW so_far AS (PARTITION BY voter_id ORDER BY inserted_at, vote_id)
QUALIFY vote_id <> first_vote_id
