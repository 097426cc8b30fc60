-- Runs, legal balls and run rate per innings and unordered batting pair.
WITH t AS (
  SELECT match_id, inning, least(batsman, non_striker) AS batter_a, greatest(batsman, non_striker) AS batter_b,
         count(*) AS deliveries, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events
  WHERE batsman IS NOT NULL AND non_striker IS NOT NULL AND batsman <> non_striker
  GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(round(CAST(CAST((runs / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate FROM t
