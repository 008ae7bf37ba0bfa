SELECT E'Dear recipient, \n\nWe are pleased to share with you the final election results:\n\n'
       || coalesce(string_agg(line, chr(10) ORDER BY line), '')
       || E'\n\nWe would like to express our gratitude for your patience and interest in our'
       || ' democratic process. For more detailed results, please visit our official website.'
       || E'\n\nBest regards,\n[Election Committee]' AS body
FROM (SELECT coalesce(final_party, 'None') || ': ' || electors || ' electors' AS line
      FROM standings)
