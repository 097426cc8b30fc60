-- Per batter and match: runs, balls faced, strike rate.
WITH batters AS (
  SELECT batsman AS player_name, match_id,
         CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS total_runs,
         count(*) AS balls_faced
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman, match_id
), batter_rows AS (
  SELECT player_name, match_id, total_runs, balls_faced, CAST(round(CAST(CAST((total_runs / NULLIF(balls_faced, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate
  FROM batters
)
SELECT * FROM batter_rows
