WITH RECURSIVE tags AS (
    SELECT vote_id, [good_id] AS tag FROM ballots WHERE good_id IS NOT NULL
    UNION ALL
    SELECT vote_id, [lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), birth_date]
    FROM ballots
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND born IS NOT NULL
),
spokes AS (SELECT vote_id, min(vote_id) OVER (PARTITION BY tag) AS hub FROM tags),
links AS (SELECT vote_id AS here, hub AS there FROM spokes UNION SELECT hub, vote_id FROM spokes),
reached AS (
    SELECT hub AS origin, hub AS vote_id FROM spokes
    UNION
    SELECT origin, there FROM reached JOIN links ON here = vote_id
)
SELECT vote_id, cluster_id, count(*) OVER together AS ballots,
       count(DISTINCT good_id) OVER together AS voter_ids
FROM (SELECT vote_id, min(origin) AS cluster_id FROM reached GROUP BY vote_id)
JOIN ballots USING (vote_id)
WINDOW together AS (PARTITION BY cluster_id)
QUALIFY count(*) OVER together > 1
