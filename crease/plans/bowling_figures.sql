-- Bowling figures per innings of the match documents.
WITH i AS (
  SELECT file_name, CAST(info.event.match_number AS VARCHAR) AS match_id, unnest(innings) AS inn,
         CAST(generate_subscripts(innings, 1) AS INTEGER) AS innings_no FROM match_docs
), o AS (
  SELECT file_name, match_id, innings_no, inn.team AS team, unnest(inn.overs) AS ov,
         generate_subscripts(inn.overs, 1) AS over_no FROM i
), d AS (
  SELECT file_name, match_id, innings_no, team, over_no, ov."over" AS "over", unnest(ov.deliveries) AS dl FROM o
), b AS (
  SELECT *, dl.bowler AS bowler, coalesce(dl.runs.total, 0) AS runs, coalesce(len(dl.wickets), 0) AS fallen,
         coalesce(dl.extras.wides, 0) = 0 AND coalesce(dl.extras.noballs, 0) = 0 AS legal FROM d
)
, maidens AS (
  SELECT file_name, innings_no, over_no, any_value(bowler) AS bowler FROM b GROUP BY file_name, innings_no, over_no
  HAVING count(*) FILTER (legal) >= 6 AND sum(runs) = 0 AND count(DISTINCT coalesce('=' || bowler, '')) = 1
), m AS (
  SELECT file_name, innings_no, bowler, count(*) AS maidens FROM maidens GROUP BY ALL
), t AS (
  SELECT file_name, innings_no, bowler, match_id, count(*) FILTER (legal) AS legal_balls,
         CAST(sum(runs) AS BIGINT) AS runs_conceded,
         CAST(sum(coalesce(len(list_filter(dl.wickets, lambda w: w.kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))), 0)) AS BIGINT) AS wickets
  FROM b GROUP BY ALL
)
SELECT t.file_name, t.innings_no, t.bowler, match_id, CAST(legal_balls // 6 + legal_balls % 6 / 10 AS DOUBLE) AS overs, legal_balls,
       coalesce(maidens, 0) AS maidens, runs_conceded, wickets,
       CAST(round(CAST(CAST((runs_conceded / NULLIF(legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS economy
FROM t LEFT JOIN m ON t.file_name = m.file_name AND t.innings_no = m.innings_no AND t.bowler IS NOT DISTINCT FROM m.bowler
