-- Transport payloads of landed events.
SELECT encode(CAST(to_json(struct_pack(match_id := match_id, inning := inning, "over" := "over",
       ball := ball, batsman := batsman, bowler := bowler, non_striker := non_striker,
       runs_batter := runs_batter, runs_extras := runs_extras, runs_total := runs_total,
       extras_wides := extras_wides, extras_no_balls := extras_no_balls, team := team)) AS VARCHAR)) AS value,
       event_time AS "timestamp"
FROM ball_events
