-- One row per landed event and broken integrity rule.
WITH e AS (SELECT * FROM ball_events)
SELECT match_id, inning, "over", ball, event_time, 'missing_field' AS rule FROM e
WHERE match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL OR batsman IS NULL
   OR bowler IS NULL OR runs_batter IS NULL OR runs_extras IS NULL OR runs_total IS NULL
   OR extras_wides IS NULL OR extras_no_balls IS NULL OR team IS NULL
UNION ALL
SELECT match_id, inning, "over", ball, event_time, 'bad_total' FROM e
WHERE runs_total <> runs_batter + runs_extras
UNION ALL
SELECT match_id, inning, "over", ball, event_time, 'team_mismatch' FROM e
WHERE inning <> team
