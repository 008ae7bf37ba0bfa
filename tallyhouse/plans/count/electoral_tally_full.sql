SELECT final_party, CAST(sum(electors) AS BIGINT) AS electors FROM awards GROUP BY final_party
