-- Identifiers registered for the players that landed events name.
WITH listed AS (
  SELECT unnest(info.players) AS side, info.registry AS registry FROM match_docs
), names AS (SELECT trim(side.team) AS team, unnest(side.names) AS name, registry FROM listed),
entries AS (SELECT team, trim(name) AS name, unnest(registry) AS r FROM names),
offers AS (
  SELECT team, name, list_sort(list(DISTINCT r.identifier)) AS identifiers
  FROM entries WHERE trim(r.name) = name AND r.identifier IS NOT NULL GROUP BY team, name
), rows AS (SELECT row_number() OVER () AS id, match_id, trim(inning) AS inning, batsman, non_striker, bowler FROM ball_events),
sides AS (
  SELECT match_id, list(DISTINCT inning) AS teams FROM rows WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY match_id
), named AS (
  SELECT id, inning AS team, trim(batsman) AS name FROM rows
  UNION SELECT id, inning, trim(non_striker) FROM rows
  UNION SELECT id, [t FOR t IN teams IF t <> inning][1], trim(bowler) FROM rows JOIN sides USING (match_id) WHERE len(teams) = 2
), counts AS (
  SELECT team, name AS player_name, count(*) AS deliveries FROM named WHERE team IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT c.team, player_name, deliveries, coalesce(identifiers, []) AS identifiers,
       CASE coalesce(len(identifiers), 0) WHEN 0 THEN 'unknown' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS status
FROM counts c LEFT JOIN offers o ON c.team = o.team AND c.player_name = o.name
