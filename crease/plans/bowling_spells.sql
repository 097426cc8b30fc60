-- Spells per bowler and innings: overs at most two apart, with runs and economy.
WITH o AS (
  SELECT match_id, inning, bowler, "over", CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS r,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS l
  FROM ball_events
  WHERE match_id IS NOT NULL AND inning IS NOT NULL AND bowler IS NOT NULL AND "over" IS NOT NULL
  GROUP BY 1, 2, 3, 4
), s AS (
  SELECT *, CASE WHEN "over" - lag("over") OVER w IS NULL OR "over" - lag("over") OVER w > 2 THEN 1 ELSE 0 END AS st
  FROM o WINDOW w AS (PARTITION BY match_id, inning, bowler ORDER BY "over")
), n AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY match_id, inning, bowler ORDER BY "over"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell
  FROM s
), g AS (
  SELECT match_id, inning, bowler, spell, min("over") AS first_over, max("over") AS last_over,
         count(*) AS overs, CAST(sum(r) AS BIGINT) AS runs_conceded, CAST(sum(l) AS BIGINT) AS legal_balls
  FROM n GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy FROM g
