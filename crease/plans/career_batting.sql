-- Batting totals per player across all matches.
WITH t AS (
  SELECT batsman AS player_name, count(DISTINCT match_id) AS matches,
         CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS runs, count(*) AS balls
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman
)
SELECT *, CAST(round(CAST(CAST((runs / NULLIF(balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate FROM t
