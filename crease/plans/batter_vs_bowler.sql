-- Head-to-head per batter and bowler.
WITH t AS (
  SELECT batsman, bowler, count(*) AS balls, CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE runs_batter = 0) AS dots
  FROM ball_events WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY batsman, bowler
)
SELECT *, CAST(round(CAST(CAST((runs / NULLIF(balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate FROM t
