-- Outcomes of the one to six deliveries before a delivery, and how often a wicket fell then.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY info.event.name, info.season, info.event.match_number
                               ORDER BY meta.revision DESC NULLS LAST, file_name DESC) AS version
  FROM match_docs
), matches AS (
  SELECT * FROM versions WHERE version = 1 OR info.event.match_number IS NULL
), 
i AS (SELECT unnest(innings) AS inn FROM matches),
b AS (SELECT flatten([o.deliveries FOR o IN inn.overs IF o.deliveries IS NOT NULL]) AS balls FROM i),
o AS (
  SELECT [CASE WHEN coalesce(len(d.wickets), 0) > 0 THEN 'W'
               WHEN coalesce(d.extras.wides, 0) > 0 OR coalesce(d.extras.noballs, 0) > 0 THEN 'X'
               ELSE CAST(coalesce(d.runs.total, 0) AS VARCHAR) END FOR d IN balls] AS outcomes
  FROM b
), d AS (SELECT outcomes, generate_subscripts(outcomes, 1) AS ball FROM o),
whole AS (SELECT count(*) AS deliveries, count(*) FILTER (outcomes[ball] = 'W') AS wickets FROM d),
leads AS (
  SELECT outcomes[ball - n:ball - 1] AS lead_up, outcomes[ball] = 'W' AS wicket
  FROM d, range(1, 7) AS r(n) WHERE n < ball
), counts AS (SELECT lead_up, count(*) AS deliveries, count(*) FILTER (wicket) AS wickets FROM leads GROUP BY lead_up)
SELECT c.lead_up, c.deliveries, c.wickets, (c.wickets / c.deliveries) / (w.wickets / w.deliveries) AS lift
FROM counts c, whole w WHERE c.wickets >= 1 AND c.wickets * 100 >= w.wickets
