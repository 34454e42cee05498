SELECT participant_id,
       round(((ogtt_0h + ogtt_1h + ogtt_2h) / 3)::DECIMAL(38, 9), 2)::DOUBLE AS mean_ogtt,
       if(mean_ogtt > 7.78, 'suspected', 'not suspected') AS status
FROM glucose_tests
WHERE mean_ogtt IS NOT NULL
