-- Batting and bowling alerts in export order.
WITH batters AS (
  SELECT batsman AS player_name, match_id,
         CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS total_runs,
         count(*) AS balls_faced
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman, match_id
), batter_rows AS (
  SELECT player_name, match_id, total_runs, balls_faced, CAST(round(CAST(CAST((total_runs / NULLIF(balls_faced, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate
  FROM batters
),
bowlers AS (
  SELECT bowler AS player_name, match_id,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs_conceded,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls_bowled
  FROM ball_events GROUP BY bowler, match_id
), bowler_rows AS (
  SELECT player_name, match_id, runs_conceded, legal_balls_bowled,
         CAST(floor(legal_balls_bowled / 6) + (legal_balls_bowled % 6) / 10 AS DOUBLE) AS overs_bowled,
         CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls_bowled, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy_rate
  FROM bowlers WHERE legal_balls_bowled > 0
),
bat_m AS (SELECT avg(strike_rate) AS m, stddev_samp(strike_rate) AS s FROM batter_rows),
bat_alerts AS (
  SELECT 'Batting' AS metric_type, player_name, strike_rate,
         CAST(round(CAST(CAST(((strike_rate - m) / NULLIF(s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS sr_z_score,
         CAST(NULL AS DOUBLE) AS economy_rate, CAST(NULL AS DOUBLE) AS econ_z_score,
         TRUE AS is_anomaly, 2.0::DOUBLE AS z_score_threshold
  FROM batter_rows, bat_m
  WHERE abs(CAST(round(CAST(CAST(((strike_rate - m) / NULLIF(s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) >= 2.0
),
qual AS (SELECT * FROM bowler_rows WHERE legal_balls_bowled >= 6),
bowl_m AS (SELECT avg(economy_rate) AS m, stddev_samp(economy_rate) AS s FROM qual),
bowl_alerts AS (
  SELECT 'Bowling' AS metric_type, player_name,
         CAST(NULL AS DOUBLE) AS strike_rate, CAST(NULL AS DOUBLE) AS sr_z_score,
         economy_rate, CAST(round(CAST(CAST(((economy_rate - m) / NULLIF(s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS econ_z_score,
         TRUE AS is_anomaly, 2.0::DOUBLE AS z_score_threshold
  FROM qual, bowl_m
  WHERE abs(CAST(round(CAST(CAST(((economy_rate - m) / NULLIF(s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) >= 2.0
),
alerts AS (SELECT * FROM bat_alerts UNION ALL SELECT * FROM bowl_alerts)
SELECT * FROM alerts
