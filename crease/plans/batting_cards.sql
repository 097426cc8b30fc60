-- Batting card of every innings: order of appearance, runs and how each batter got out.
WITH i AS (SELECT file_name, unnest(innings) AS inn, generate_subscripts(innings, 1) AS innings_no FROM match_docs),
b AS (
  SELECT file_name, innings_no, flatten([o.deliveries FOR o IN inn.overs IF o.deliveries IS NOT NULL]) AS balls FROM i
), d AS (SELECT file_name, innings_no, generate_subscripts(balls, 1) AS ball, unnest(balls) AS dl FROM b),
s AS (
  SELECT *, sum(coalesce(dl.runs.total, 0)) OVER (PARTITION BY file_name, innings_no ORDER BY ball) AS score FROM d
), w AS (SELECT file_name, innings_no, ball, score, dl.bowler AS bowler, generate_subscripts(dl.wickets, 1) AS nth, unnest(dl.wickets) AS w FROM s),
seen AS (
  SELECT file_name, innings_no, dl.batter AS player_name, ball, 0 AS place FROM d
  UNION ALL SELECT file_name, innings_no, dl.non_striker, ball, 1 FROM d
  UNION ALL SELECT file_name, innings_no, w.player_out, ball, 1 + nth FROM w
), players AS (
  SELECT file_name, innings_no, player_name,
         row_number() OVER (PARTITION BY file_name, innings_no ORDER BY min((ball, place))) AS batting_position
  FROM seen WHERE player_name IS NOT NULL GROUP BY file_name, innings_no, player_name
), faced AS (
  SELECT file_name, innings_no, dl.batter AS player_name, sum(coalesce(dl.runs.batter, 0)) AS runs, count(*) AS balls,
         count(*) FILTER (dl.runs.batter = 4) AS fours, count(*) FILTER (dl.runs.batter = 6) AS sixes
  FROM d GROUP BY ALL
), outs AS (
  SELECT file_name, innings_no, w.player_out AS player_name, w.kind AS how_out,
         [f.name FOR f IN coalesce(w.fielders, []) IF f.name IS NOT NULL] AS fielders,
         CASE WHEN w.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket') THEN bowler END AS bowler,
         CAST(score AS BIGINT) AS score_at_fall
  FROM w QUALIFY row_number() OVER (PARTITION BY file_name, innings_no, w.player_out ORDER BY ball DESC, nth DESC) = 1
)
SELECT p.file_name, CAST(p.innings_no AS INTEGER) AS innings_no, p.player_name, CAST(batting_position AS INTEGER) AS batting_position,
       CAST(coalesce(runs, 0) AS BIGINT) AS runs, coalesce(balls, 0) AS balls, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       how_out, fielders, bowler, score_at_fall
FROM players p LEFT JOIN faced USING (file_name, innings_no, player_name) LEFT JOIN outs USING (file_name, innings_no, player_name)
