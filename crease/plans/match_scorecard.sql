-- Nested scorecard per match, one element per innings ordered by name.
WITH i AS (
  SELECT match_id, inning, count(*) AS n, CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs,
         CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls
  FROM ball_events WHERE match_id IS NOT NULL GROUP BY match_id, inning
)
SELECT match_id, CAST(sum(n) AS BIGINT) AS deliveries,
       coalesce(list(struct_pack(inning := inning, runs := runs, legal_balls := legal_balls,
                                 overs := CAST(floor(legal_balls / 6) + (legal_balls % 6) / 10 AS DOUBLE),
                                 run_rate := CAST(round(CAST(CAST((runs / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) ORDER BY inning)
                FILTER (WHERE inning IS NOT NULL), []) AS innings
FROM i GROUP BY match_id
