SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city,
       lower(trim(street, ' ')) AS street, count(DISTINCT good_id) AS voters, count(*) AS ballots,
       count(DISTINCT nullif(lower(trim(last_name, ' ')), '')) AS last_names
FROM ballots
WHERE trim(state, ' ') <> '' AND trim(city, ' ') <> '' AND trim(street, ' ') <> ''
GROUP BY 1, 2, 3
HAVING count(DISTINCT good_id) >= 10
