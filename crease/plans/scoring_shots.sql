-- Balls per batter by runs off the bat, with boundary share.
WITH t AS (
  SELECT batsman AS player_name, count(*) AS balls,
         count(*) FILTER (WHERE runs_batter = 0) AS dots,
         count(*) FILTER (WHERE runs_batter = 1) AS ones,
         count(*) FILTER (WHERE runs_batter = 2) AS twos,
         count(*) FILTER (WHERE runs_batter = 3) AS threes,
         count(*) FILTER (WHERE runs_batter = 4) AS fours,
         count(*) FILTER (WHERE runs_batter = 6) AS sixes
  FROM ball_events WHERE batsman IS NOT NULL GROUP BY batsman
)
SELECT *, CAST(round(CAST(CAST(((fours + sixes) / NULLIF(balls, 0) * 100.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS boundary_pct FROM t
