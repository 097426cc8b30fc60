-- Five best death-over economies, 60+ legal death balls, ties kept.
WITH t AS (
  SELECT bowler AS player_name, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs_conceded,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events WHERE bowler IS NOT NULL AND ("over" >= 16 OR "over" IS NULL) GROUP BY bowler
), r AS (
  SELECT *, CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy FROM t WHERE legal_balls >= 60
), k AS (SELECT *, CAST(rank() OVER (ORDER BY economy ASC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 5
