-- Per bowler and match: runs conceded, legal balls, overs, economy.
WITH bowlers AS (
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
SELECT * FROM bowler_rows
