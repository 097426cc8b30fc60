-- Innings scoreboard per match and batting team.
WITH t AS (
  SELECT match_id, inning, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS total_runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events GROUP BY match_id, inning
)
SELECT match_id, inning, total_runs, legal_balls, CAST(floor(legal_balls / 6) + (legal_balls % 6) / 10 AS DOUBLE) AS overs,
       CAST(round(CAST(CAST((total_runs / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate
FROM t WHERE legal_balls > 0
