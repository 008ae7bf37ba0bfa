SELECT state, abbrev, party, CASE WHEN party = 'Republican' THEN 0 ELSE 1 END AS party_code,
       percentage, coalesce(party, 'None') || ': ' || percentage || '%' AS hover_text
FROM winners LEFT JOIN state_lookup ON name = state
