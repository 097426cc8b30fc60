-- Phase table as exported to JSON lines and read back.
WITH phases AS (
  SELECT match_id, team AS batting_team, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS phase_runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS phase_legal_balls,
         CAST(0 AS BIGINT) AS phase_wickets_lost
  FROM ball_events GROUP BY 1, 2, 3
), phase_rows AS (
  SELECT *, CAST(round(CAST(CAST((phase_runs / NULLIF(phase_legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS phase_run_rate FROM phases
)
SELECT * FROM phase_rows
