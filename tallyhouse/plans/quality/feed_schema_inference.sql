WITH RECURSIVE nodes AS (
    SELECT message_id, CAST(NULL AS VARCHAR) AS path, CAST(doc AS JSON) AS node FROM objects
    UNION ALL
    SELECT message_id, concat_ws('.', path, key),
           node -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS key FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                THEN lower(json_type(node))
            ELSE 'number' END AS json_type,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) / (SELECT count(doc) FROM objects) * 100 AS percentage
FROM nodes
WHERE path IS NOT NULL
GROUP BY 1, 2
