-- Wickets, runs and run rate per innings and phase of the match documents.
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
, t AS (
  SELECT file_name, innings_no, match_id, team AS batting_team,
         CASE WHEN "over" < 6 THEN 'Powerplay' WHEN "over" < 16 THEN 'Middle Overs' ELSE 'Death Overs' END AS match_phase,
         CAST(sum(runs) AS BIGINT) AS phase_runs, count(*) FILTER (legal) AS phase_legal_balls,
         CAST(sum(fallen) AS BIGINT) AS phase_wickets_lost
  FROM b GROUP BY ALL
)
SELECT *, CAST(round(CAST(CAST((phase_runs / NULLIF(phase_legal_balls, 0) * 6.0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS phase_run_rate FROM t
