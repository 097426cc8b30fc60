-- Rows of the three gold tables.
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
phases AS (
  SELECT match_id, team AS batting_team, CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS phase_runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS phase_legal_balls,
         CAST(0 AS BIGINT) AS phase_wickets_lost
  FROM ball_events GROUP BY 1, 2, 3
), phase_rows AS (
  SELECT *, CAST(round(CAST(CAST((phase_runs / NULLIF(phase_legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS phase_run_rate FROM phases
)
SELECT 'batters' AS output, count(*) AS rows FROM batter_rows
UNION ALL SELECT 'bowlers', count(*) FROM bowler_rows
UNION ALL SELECT 'phases', count(*) FROM phase_rows
