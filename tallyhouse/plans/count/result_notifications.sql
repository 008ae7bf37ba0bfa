WITH outcomes AS (
    SELECT state, party, percentage, electors,
           coalesce(party, 'None') || ' wins ' || state || ' with ' || percentage
           || '% of the valid votes and takes ' || coalesce(CAST(electors AS VARCHAR), 'no')
           || ' electors.' AS body
    FROM winners LEFT JOIN state_electors USING (state)
    UNION ALL
    (SELECT NULL, final_party, NULL, electors,
            coalesce(final_party, 'None') || ' leads the nation with ' || electors || ' electors.'
     FROM standings ORDER BY electors DESC, final_party NULLS LAST LIMIT 1)
),
subscriptions AS (
    SELECT regexp_replace(phone, '[ ()-]', '', 'g') AS phone, state,
           min(recipient_id) AS recipient_id
    FROM recipients
    GROUP BY 1, 2
)
SELECT s.*, party, percentage, electors, body
FROM subscriptions AS s JOIN outcomes AS o ON s.state IS NOT DISTINCT FROM o.state
WHERE regexp_full_match(phone, '\+[0-9]{8,15}')
