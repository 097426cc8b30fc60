-- Innings run rates with |z| >= 2 over all innings.
WITH t AS (
  SELECT match_id, inning, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal
  FROM ball_events GROUP BY match_id, inning
), r AS (SELECT match_id, inning, CAST(round(CAST(CAST((runs / NULLIF(legal, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS run_rate FROM t WHERE legal > 0),
m AS (SELECT avg(run_rate) AS m, stddev_samp(run_rate) AS s FROM r),
z AS (SELECT match_id, inning, run_rate, CAST(round(CAST(CAST(((run_rate - m) / NULLIF(s, 0)) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rr_z_score FROM r, m)
SELECT * FROM z WHERE abs(rr_z_score) >= 2.0
