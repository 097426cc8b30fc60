-- Wides and no-balls per bowler and match.
SELECT bowler, match_id,
       count(*) FILTER (WHERE extras_wides > 0) AS wides,
       count(*) FILTER (WHERE extras_no_balls > 0) AS no_balls,
       CAST(sum(coalesce(extras_wides, 0)) AS BIGINT) AS wide_runs,
       CAST(sum(coalesce(extras_no_balls, 0)) AS BIGINT) AS no_ball_runs
FROM ball_events WHERE bowler IS NOT NULL GROUP BY bowler, match_id
