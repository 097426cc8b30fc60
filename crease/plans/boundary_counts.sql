-- Fours and sixes per batter and match.
SELECT batsman, match_id,
       count(*) FILTER (WHERE runs_batter = 4) AS fours,
       count(*) FILTER (WHERE runs_batter = 6) AS sixes,
       4 * count(*) FILTER (WHERE runs_batter = 4) + 6 * count(*) FILTER (WHERE runs_batter = 6) AS boundary_runs
FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman, match_id
