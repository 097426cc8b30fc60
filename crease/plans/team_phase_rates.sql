-- Run rate per batting team and phase across all matches.
WITH t AS (
  SELECT team, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase, count(DISTINCT match_id) AS matches,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs, CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events WHERE team IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(round(CAST(CAST((runs / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate FROM t
