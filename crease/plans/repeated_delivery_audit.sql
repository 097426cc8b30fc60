-- Delivery keys held by 2+ rows, with copies and versions.
WITH v AS (
  SELECT match_id, inning, "over", ball, count(*) AS c
  FROM ball_events
  GROUP BY match_id, inning, "over", ball, batsman, bowler, non_striker, runs_batter, runs_extras,
           runs_total, extras_wides, extras_no_balls, team
)
SELECT match_id, inning, "over", ball, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY match_id, inning, "over", ball HAVING sum(c) >= 2
