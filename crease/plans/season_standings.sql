-- League table of each competition and season from the match documents.
WITH versions AS (
  SELECT *, info.event.name AS competition, info.season AS season,
         row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                            ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT file_name, competition, season, list_distinct(info.teams) AS teams, info.outcome.winner AS winner,
         coalesce(info.outcome.result = 'tie', false) AS tie, innings
  FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), i AS (
  SELECT file_name, unnest(innings[1:2]) AS inn, generate_subscripts(innings[1:2], 1) AS no FROM matches
), o AS (SELECT file_name, no, inn.team AS team, unnest(inn.overs) AS ov FROM i),
d AS (SELECT file_name, no, team, unnest(ov.deliveries) AS dl FROM o),
totals AS (
  SELECT file_name, no, team, sum(coalesce(dl.runs.total, 0)) AS runs,
         CASE WHEN sum(coalesce(len(dl.wickets), 0)) >= 10 THEN 20
              ELSE count(*) FILTER (coalesce(dl.extras.wides, 0) = 0 AND coalesce(dl.extras.noballs, 0) = 0) / 6 END AS overs
  FROM d GROUP BY ALL
), sides AS (SELECT * EXCLUDE (teams, innings), unnest(teams) AS team FROM matches),
rates AS (
  SELECT s.competition, s.season, s.team,
         sum(t.runs) FILTER (t.team = s.team) / nullif(sum(t.overs) FILTER (t.team = s.team), 0)
         - sum(t.runs) FILTER (t.team <> s.team) / nullif(sum(t.overs) FILTER (t.team <> s.team), 0) AS rate
  FROM sides s JOIN totals t USING (file_name) WHERE s.winner IS NOT NULL OR s.tie GROUP BY ALL
), tally AS (
  SELECT competition, season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
         count(*) FILTER (winner <> team) AS lost, count(*) FILTER (winner IS NULL AND tie) AS tied,
         count(*) FILTER (winner IS NULL AND NOT tie) AS no_result
  FROM sides GROUP BY ALL
), league AS (
  SELECT t.*, 2 * won + tied + no_result AS points, round(r.rate, 3) AS net_run_rate
  FROM tally t LEFT JOIN rates r ON t.competition IS NOT DISTINCT FROM r.competition
    AND t.season IS NOT DISTINCT FROM r.season AND t.team IS NOT DISTINCT FROM r.team
)
SELECT *, CAST(rank() OVER (PARTITION BY competition, season ORDER BY points DESC, net_run_rate DESC NULLS LAST) AS INTEGER) AS position
FROM league
