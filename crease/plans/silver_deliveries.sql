-- Conformed per-delivery layer of ball_events.
SELECT match_id, inning, team AS batting_team, "over", ball, event_time,
       batsman AS striker, bowler, non_striker,
       CAST(coalesce(runs_total, 0) AS INTEGER) AS total_runs,
       CAST(coalesce(runs_batter, 0) AS INTEGER) AS batter_runs,
       CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END AS is_legal_delivery,
       0 AS is_wicket,
       CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase
FROM ball_events
