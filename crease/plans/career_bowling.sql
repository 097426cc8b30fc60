-- Bowling totals per player across all matches.
WITH t AS (
  SELECT bowler AS player_name, count(DISTINCT match_id) AS matches,
         CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs_conceded,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events WHERE bowler IS NOT NULL GROUP BY bowler
)
SELECT player_name, matches, runs_conceded, legal_balls, CAST(floor(legal_balls / 6) + (legal_balls % 6) / 10 AS DOUBLE) AS overs,
       CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy
FROM t WHERE legal_balls > 0
