SELECT *, coalesce(final_party, 'None') || ': ' || electors || ' electors' AS alert_line
FROM standings
