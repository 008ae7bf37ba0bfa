SELECT * FROM standings
