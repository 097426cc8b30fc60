-- Mean, sample deviation and count of strike rates and qualified economies.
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
)
SELECT 'Batting' AS metric_type, avg(strike_rate) AS mean, stddev_samp(strike_rate) AS sd, count(strike_rate) AS n FROM batter_rows
UNION ALL
SELECT 'Bowling', avg(economy_rate), stddev_samp(economy_rate), count(economy_rate) FROM bowler_rows WHERE legal_balls_bowled >= 6
