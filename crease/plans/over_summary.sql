-- Per innings and over: deliveries, legal balls, runs, extras, wides, no-balls.
SELECT match_id, inning, "over", count(*) AS deliveries,
       CAST(sum(CASE WHEN extras_wides = 0 AND extras_no_balls = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
       CAST(sum(coalesce(runs_total, 0)) AS BIGINT) AS runs,
       CAST(sum(coalesce(runs_extras, 0)) AS BIGINT) AS extras,
       count(*) FILTER (WHERE extras_wides > 0) AS wides,
       count(*) FILTER (WHERE extras_no_balls > 0) AS no_balls
FROM ball_events GROUP BY match_id, inning, "over"
