-- What a first innings can still expect: the mean over all innings at a position of the
-- mean of the overs begun there and of what was to come from where they led.
WITH RECURSIVE versions AS (
  SELECT *, row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                               ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT * FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), 
firsts AS (
  SELECT file_name, [o.deliveries FOR o IN innings[1].overs IF len(o.deliveries) > 0] AS overs
  FROM matches WHERE info.outcome.result IS DISTINCT FROM 'no result'
), o AS (SELECT file_name, generate_subscripts(overs, 1) - 1 AS over_no, unnest(overs) AS balls FROM firsts),
facts AS (
  SELECT file_name, over_no, list_sum([coalesce(d.runs.total, 0) FOR d IN balls]) AS runs,
         list_sum([coalesce(len(d.wickets), 0) FOR d IN balls]) AS wickets
  FROM o
), positions AS (
  SELECT file_name, over_no, runs, coalesce(sum(runs) OVER before, 0) AS score, coalesce(sum(wickets) OVER before, 0) AS lost,
         lead(over_no) OVER (PARTITION BY file_name ORDER BY over_no) IS NOT NULL AS goes_on,
         sum(wickets) OVER (PARTITION BY file_name ORDER BY over_no) AS lost_after
  FROM facts
  WINDOW before AS (PARTITION BY file_name ORDER BY over_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), solved AS (
  SELECT max(over_no) + 1 AS over_no, MAP {CAST(-1 AS HUGEINT): CAST(0 AS DOUBLE)} AS to_come FROM positions
  UNION ALL
  SELECT s.over_no - 1, (
    SELECT map_from_entries(list((lost, value))) FROM (
      SELECT CAST(lost AS HUGEINT) AS lost, avg(runs + CASE WHEN goes_on THEN s.to_come[CAST(lost_after AS HUGEINT)] ELSE 0 END) AS value
      FROM positions p WHERE p.over_no = s.over_no - 1 GROUP BY lost))
  FROM solved s WHERE s.over_no > 0
)
SELECT CAST(p.over_no AS INTEGER) AS overs_bowled, CAST(p.lost AS INTEGER) AS wickets_lost, count(*) AS innings,
       avg(score) AS mean_score, any_value(s.to_come[CAST(p.lost AS HUGEINT)]) AS runs_to_come
FROM positions p JOIN solved s ON p.over_no = s.over_no GROUP BY p.over_no, p.lost
