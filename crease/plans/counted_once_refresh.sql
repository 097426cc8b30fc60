-- Rows and runs of each innings as landed and with every delivery counted once.
WITH sent AS (
  SELECT * EXCLUDE (event_time), count(*) AS sent FROM ball_events
  WHERE coalesce(match_id, inning, batsman, bowler, non_striker, team) IS NOT NULL
     OR coalesce("over", ball, runs_batter, runs_extras, runs_total, extras_wides, extras_no_balls) IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT match_id, inning, CAST(sum(sent) AS BIGINT) AS landed_rows, count(*) AS deliveries,
         CAST(sum(sent * coalesce(runs_total, 0)) AS BIGINT) AS landed_runs, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs,
         count(*) FILTER (extras_wides = 0 AND extras_no_balls = 0) AS legal_balls
  FROM sent GROUP BY match_id, inning
)
SELECT *, CAST(round(CAST(CAST(runs / nullif(legal_balls, 0) * 6.0 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate FROM t
