-- Catches, stumpings and run-outs of every fielder.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                               ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT * FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), 
i AS (SELECT file_name, unnest(innings) AS inn FROM matches),
o AS (SELECT file_name, unnest(inn.overs) AS ov FROM i),
d AS (SELECT file_name, unnest(ov.deliveries) AS dl FROM o),
w AS (SELECT file_name, dl.bowler AS bowler, unnest(dl.wickets) AS w FROM d),
credits AS (
  SELECT file_name, w.kind AS kind,
         unnest(CASE WHEN w.kind = 'caught and bowled' THEN [bowler]
                     WHEN w.kind IN ('caught', 'stumped', 'run out') THEN list_distinct([f.name FOR f IN w.fielders]) END) AS player_name
  FROM w
)
SELECT player_name, count(DISTINCT file_name) AS matches, count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS catches,
       count(*) FILTER (kind = 'stumped') AS stumpings, count(*) FILTER (kind = 'run out') AS run_outs
FROM credits WHERE player_name IS NOT NULL GROUP BY player_name
