-- Economy per bowler and phase across all matches.
WITH t AS (
  SELECT bowler, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs_conceded, CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events WHERE bowler IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy FROM t WHERE legal_balls > 0
