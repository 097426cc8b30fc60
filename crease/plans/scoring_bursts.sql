-- The stretch of each innings with the highest surplus over its own average, by
-- comparing all stretches.
WITH i AS (SELECT file_name, unnest(innings) AS inn, generate_subscripts(innings, 1) AS innings_no FROM match_docs),
b AS (
  SELECT file_name, innings_no, inn.team AS team, flatten([o.deliveries FOR o IN inn.overs IF o.deliveries IS NOT NULL]) AS balls
  FROM i
), d AS (
  SELECT file_name, innings_no, team, len(balls) AS n, generate_subscripts(balls, 1) AS ball, unnest(balls) AS dl FROM b
), s AS (
  SELECT file_name, innings_no, team, n, ball, sum(coalesce(dl.runs.total, 0)) OVER w AS upto,
         upto - coalesce(dl.runs.total, 0) AS before, sum(coalesce(dl.runs.total, 0)) OVER (PARTITION BY file_name, innings_no) AS total
  FROM d WINDOW w AS (PARTITION BY file_name, innings_no ORDER BY ball)
), stretches AS (
  SELECT a.file_name, a.innings_no, a.team, a.ball AS first_ball, z.ball AS last_ball, z.upto - a.before AS runs, a.n,
         (z.upto - a.before) * a.n - (z.ball - a.ball + 1) * a.total AS surplus
  FROM s a JOIN s z ON a.file_name = z.file_name AND a.innings_no = z.innings_no AND a.ball <= z.ball
)
SELECT file_name, CAST(innings_no AS INTEGER) AS innings_no, team, first_ball, last_ball, CAST(runs AS BIGINT) AS runs,
       CAST(surplus AS DOUBLE) / n AS surplus
FROM stretches
QUALIFY row_number() OVER (PARTITION BY file_name, innings_no ORDER BY surplus DESC, first_ball, last_ball) = 1
