-- Deliveries per match phase.
SELECT CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase, count(*) AS count
FROM ball_events GROUP BY 1
