-- Share of legal balls without a run, per bowler and match.
WITH t AS (
  SELECT bowler, match_id, CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
         count(*) FILTER (WHERE CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END = 1 AND coalesce(runs_total, 0) = 0) AS dot_balls
  FROM ball_events GROUP BY bowler, match_id
)
SELECT *, CAST(round(CAST(CAST((dot_balls / NULLIF(legal_balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS dot_pct FROM t WHERE legal_balls > 0
