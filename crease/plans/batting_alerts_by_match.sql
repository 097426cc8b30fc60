-- Strike rates with |z| >= 2 within their own match.
WITH batters AS (
  SELECT batsman AS player_name, match_id,
         CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS total_runs,
         count(*) AS balls_faced
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman, match_id
), batter_rows AS (
  SELECT player_name, match_id, total_runs, balls_faced, CAST(round(CAST(CAST((total_runs / NULLIF(balls_faced, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate
  FROM batters
),
m AS (SELECT match_id, avg(strike_rate) AS m, stddev_samp(strike_rate) AS s FROM batter_rows GROUP BY match_id),
z AS (
  SELECT b.player_name, b.match_id, b.strike_rate, CAST(round(CAST(CAST(((b.strike_rate - m.m) / NULLIF(m.s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS sr_z_score
  FROM batter_rows b JOIN m ON b.match_id IS NOT DISTINCT FROM m.match_id
)
SELECT * FROM z WHERE abs(sr_z_score) >= 2.0
