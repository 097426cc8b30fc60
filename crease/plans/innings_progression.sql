-- Over-by-over runs with cumulative runs, legal balls and run rate.
WITH o AS (
  SELECT match_id, inning, "over", CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS over_runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal
  FROM ball_events WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL
  GROUP BY match_id, inning, "over"
), c AS (
  SELECT match_id, inning, "over", over_runs,
         CAST(sum(over_runs) OVER (PARTITION BY match_id, inning ORDER BY "over") AS BIGINT) AS cum_runs,
         CAST(sum(legal) OVER (PARTITION BY match_id, inning ORDER BY "over") AS BIGINT) AS cum_legal
  FROM o
)
SELECT *, CAST(round(CAST(CAST((cum_runs / NULLIF(cum_legal, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate_to_date FROM c
