-- Ten best strike rates across all matches, 100+ balls, ties kept.
WITH t AS (
  SELECT batsman AS player_name, CAST(sum(coalesce(runs_batter, 0)) AS BIGINT) AS runs, count(*) AS balls
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman
), r AS (
  SELECT *, CAST(round(CAST(CAST((runs / NULLIF(balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS strike_rate FROM t WHERE balls >= 100
), k AS (SELECT *, CAST(rank() OVER (ORDER BY strike_rate DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 10
