-- Each batter's last five innings against all earlier ones.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                               ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT * FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), 
i AS (
  SELECT file_name, info.dates[1] AS date, unnest(innings[1:2]) AS inn, generate_subscripts(innings[1:2], 1) AS no FROM matches
), o AS (SELECT file_name, date, no, unnest(inn.overs) AS ov FROM i WHERE date IS NOT NULL),
d AS (SELECT file_name, date, no, unnest(ov.deliveries) AS dl FROM o),
innings AS (
  SELECT dl.batter AS player_name, date, file_name, no, sum(coalesce(dl.runs.batter, 0)) AS runs, count(*) AS balls
  FROM d WHERE dl.batter IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY date DESC, file_name DESC, no DESC) <= 5 AS recent FROM innings
)
SELECT player_name, count(*) AS innings, max(date) AS last_date,
       avg(runs) FILTER (recent) AS recent_runs, avg(runs) FILTER (NOT recent) AS earlier_runs,
       round(sum(runs) FILTER (recent) / sum(balls) FILTER (recent) * 100, 2) AS recent_strike_rate,
       round(sum(runs) FILTER (NOT recent) / sum(balls) FILTER (NOT recent) * 100, 2) AS earlier_strike_rate
FROM placed GROUP BY player_name HAVING count(*) > 5
