-- Runs each player was worth beyond what innings usually bring from the same position.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                               ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT * FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), 
i AS (SELECT file_name, unnest(innings[1:2]) AS inn, generate_subscripts(innings[1:2], 1) AS no FROM matches),
b AS (SELECT file_name, no, flatten([o.deliveries FOR o IN inn.overs IF o.deliveries IS NOT NULL]) AS balls FROM i),
d AS (SELECT file_name, no, generate_subscripts(balls, 1) AS ball, unnest(balls) AS dl FROM b),
f AS (
  SELECT file_name, no, ball, dl.batter AS batter, dl.bowler AS bowler, coalesce(dl.runs.total, 0) AS runs,
         coalesce(sum(CASE WHEN coalesce(dl.extras.wides, 0) = 0 AND coalesce(dl.extras.noballs, 0) = 0 THEN 1 ELSE 0 END) OVER before, 0) AS legal,
         coalesce(sum(coalesce(len(dl.wickets), 0)) OVER before, 0) AS lost,
         sum(coalesce(dl.runs.total, 0)) OVER (PARTITION BY file_name, no ORDER BY ball ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
  FROM d WINDOW before AS (PARTITION BY file_name, no ORDER BY ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), usual AS (
  SELECT no, legal, lost, avg(rest) AS usual
  FROM (SELECT no, legal, lost, arg_min(rest, ball) AS rest FROM f GROUP BY file_name, no, legal, lost) GROUP BY no, legal, lost
), worth AS (
  SELECT f.batter, f.bowler,
         runs + coalesce(lead(usual) OVER (PARTITION BY file_name, no ORDER BY ball), 0) - usual AS worth
  FROM f JOIN usual USING (no, legal, lost)
), sides AS (
  SELECT batter AS player_name, worth AS faced, NULL AS bowled FROM worth UNION ALL SELECT bowler, NULL, worth FROM worth
)
SELECT player_name, count(faced) AS balls_faced, round(coalesce(sum(faced), 0), 6) AS batting_impact,
       count(bowled) AS balls_bowled, round(-coalesce(sum(bowled), 0), 6) AS bowling_impact
FROM sides WHERE player_name IS NOT NULL GROUP BY player_name
